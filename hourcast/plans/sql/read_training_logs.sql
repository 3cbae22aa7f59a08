-- with: log_lines
SELECT log_path, line_no, nullif(path.family, '') AS family, nullif(path.version, '')::BIGINT AS version,
       epoch::INT AS epoch, step::BIGINT AS step,
       CASE WHEN isfinite(try_cast(COLUMNS('^((train|val)_.*)') AS DOUBLE))
            THEN try_cast(COLUMNS('^((train|val)_.*)') AS DOUBLE) END AS "\1"
FROM (SELECT *, regexp_extract(log_path, '^models/([^/]+)_logs/version_([0-9]+)/metrics\.csv$',
                               ['family', 'version']) AS path
      FROM log_lines)
