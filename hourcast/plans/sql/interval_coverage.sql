-- with: pairs
WITH bands AS (
    SELECT model, step, list(e ORDER BY e)[ceil(count(*) / 20)::INT] AS low,
           list(e ORDER BY e)[ceil(19 * count(*) / 20)::INT] AS high
    FROM pairs
    WHERE cutoff <= (SELECT max(cutoff) FROM backtest_windows) - INTERVAL 96 HOURS
    GROUP BY model, step
)
SELECT model, unique_id, count(*) AS n_pairs, count(*) FILTER (e < low) AS n_below,
       count(*) FILTER (e > high) AS n_above, avg((e BETWEEN low AND high)::INT) AS coverage
FROM pairs JOIN bands USING (model, step)
WHERE cutoff >= (SELECT max(cutoff) FROM backtest_windows) - INTERVAL 72 HOURS
GROUP BY model, unique_id
