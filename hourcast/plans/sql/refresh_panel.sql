-- with: prepare_panel, early_panel
SELECT unique_id, ds, prepare_panel.y, early_panel.y AS stored_y
FROM prepare_panel LEFT JOIN early_panel USING (unique_id, ds)
