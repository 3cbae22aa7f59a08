-- with: pairs
WITH moves AS (
    SELECT a.unique_id, a.ds AS earlier, b.ds AS later, abs(b.y::DOUBLE - a.y) AS move
    FROM panel_hours a JOIN panel_hours b ON a.unique_id = b.unique_id AND b.ds = a.ds + INTERVAL 1 HOUR
),
scales AS (
    SELECT window_id, model, w.unique_id, nullif(avg(move), 0) AS scale
    FROM backtest_windows w
    LEFT JOIN moves m ON w.unique_id = m.unique_id AND earlier > cutoff - INTERVAL 168 HOURS AND later <= cutoff
    GROUP BY ALL
)
SELECT model, unique_id, count(DISTINCT window_id) FILTER (scale IS NULL) AS n_skipped,
       count(e / scale) AS n_pairs, avg(abs(e) / scale) AS mase
FROM scales LEFT JOIN pairs USING (window_id, model, unique_id)
GROUP BY model, unique_id
