-- with: early_observations as kept, station_hours, filled_panel
SELECT * FROM filled_panel
