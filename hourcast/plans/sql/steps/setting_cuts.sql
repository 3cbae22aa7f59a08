-- with: setting_borders
SELECT *, greatest(max_idx - 2 * h * n, encoder + h) AS val_idx,
       greatest(max_idx - h * n, val_idx + h) AS raised,
       if(raised >= max_idx, max_idx - h, raised) AS test_idx,
       first_ds + to_hours(val_idx) AS val_cut, first_ds + to_hours(test_idx) AS test_cut
FROM setting_borders
