-- with: borders
SELECT unique_id, ds, date_diff('hour', (SELECT first_ds FROM borders), ds) AS time_idx,
       CASE WHEN ds <= (SELECT val_cut FROM borders) THEN 'train'
            WHEN ds <= (SELECT test_cut FROM borders) THEN 'validation'
            ELSE 'test'
       END AS split,
       y
FROM panel_hours
