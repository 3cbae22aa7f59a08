-- Every hour of each series, repeating the last stored row where one is missing, with the calendar covariates.
SELECT s.unique_id, s.ds, s.ds != stored.ds AS filled, y, fh, ff, fx, u, p, q, rh,
       sin(2 * pi() * hour(s.ds) / 24) AS hour_sin, cos(2 * pi() * hour(s.ds) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(s.ds) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(s.ds) - 1) / 7) AS dow_cos,
       sin(2 * pi() * month(s.ds) / 12) AS month_sin, cos(2 * pi() * month(s.ds) / 12) AS month_cos,
       hour(s.ds)::DOUBLE AS hour, (isodow(s.ds) - 1)::DOUBLE AS dow, month(s.ds)::DOUBLE AS month
FROM (SELECT unique_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds
      FROM panel_hours GROUP BY unique_id) s
ASOF JOIN panel_hours stored ON s.unique_id = stored.unique_id AND s.ds >= stored.ds
