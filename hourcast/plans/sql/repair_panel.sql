-- with: panel_with_holes as station_hours, filled_panel
SELECT * FROM filled_panel
