WITH cuts AS (
    SELECT unique_id, date_diff('hour', min(ds), max(ds)) AS max_idx, greatest(max_idx - 336, 192) AS val_cut,
           greatest(max_idx - 168, val_cut + 24) AS raised, if(raised >= max_idx, max_idx - 24, raised) AS test_cut,
           generate_series(167, max_idx - 24) AS cutoffs
    FROM panel_hours
    GROUP BY unique_id
),
counts AS (
    SELECT unique_id, max_idx, val_cut, test_cut,
           len([c FOR c IN cutoffs IF c + 24 <= val_cut]) AS n_train,
           len([c FOR c IN cutoffs IF c >= val_cut AND c + 24 <= test_cut]) AS n_validation,
           len([c FOR c IN cutoffs IF c >= test_cut]) AS n_test
    FROM cuts
)
SELECT *, n_train > 0 AND n_validation > 0 AND n_test > 0 AS usable FROM counts
