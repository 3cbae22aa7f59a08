WITH kept AS (
    SELECT unique_id, date_trunc('hour', ds) AS ds,
           if(isfinite(COLUMNS('^(y|fh|ff|fx|u|p|q|rh)$')), COLUMNS('^(y|fh|ff|fx|u|p|q|rh)$'), NULL) AS "\1"
    FROM imported_panel
    WHERE unique_id IS NOT NULL AND imported_panel.ds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_id, date_trunc('hour', imported_panel.ds) ORDER BY row_id) = 1
)
SELECT *, unique_id AS stn
FROM (SELECT unique_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds FROM kept GROUP BY unique_id)
LEFT JOIN kept USING (unique_id, ds)
