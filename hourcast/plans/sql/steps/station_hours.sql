-- Every hour of each station's span, with the readings of `kept` in whole units.
SELECT 'STN_' || stn AS unique_id, stn, ds, kept.stn IS NOT NULL AS delivered,
       t / 10 AS y, fh / 10 AS fh, ff / 10 AS ff, fx / 10 AS fx, u::DOUBLE AS u, p / 10 AS p, q::DOUBLE AS q,
       CASE WHEN rh = -1 THEN 0 ELSE rh END / 10 AS rh
FROM (SELECT stn, unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds FROM kept GROUP BY stn)
LEFT JOIN kept USING (stn, ds)
