-- with: setting_cuts
SELECT first_ds, last_ds, val_cut, test_cut FROM setting_cuts WHERE encoder = 168
