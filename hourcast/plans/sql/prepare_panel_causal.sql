-- with: kept_observations as kept, station_hours
SELECT unique_id, ds,
       coalesce(last_value(COLUMNS('^(y|fh|ff|fx|u|p|q|rh)$') IGNORE NULLS) OVER past, 0)::FLOAT AS "\1",
       date_diff('hour', max(ds) FILTER (station_hours.y IS NOT NULL) OVER past, ds) AS y_age
FROM station_hours
WINDOW past AS (PARTITION BY stn ORDER BY ds)
QUALIFY y_age IS NOT NULL
