WITH pieces AS (SELECT station_id, unnest(string_split(periods, ',')) AS piece FROM download_settings),
wanted AS (
    SELECT DISTINCT station_id, regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS period,
           'hourly_' || station_id || '_' || period || '.zip' AS file_name
    FROM pieces
)
SELECT station_id, period, file_name, content IS NOT NULL AS present, octet_length(content) AS size_bytes
FROM wanted LEFT JOIN station_archives USING (file_name)
WHERE period != ''
