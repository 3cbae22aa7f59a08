-- with: events
WITH running AS (
    SELECT DISTINCT method, path, status, ts, tick_before,
           count(*) OVER (PARTITION BY method, path, status ORDER BY ts) AS value
    FROM events
    WHERE status IS NOT NULL
),
ticks AS (
    SELECT method, path, status,
           unnest(range(min(tick_before), (SELECT max(ts) FROM events) + INTERVAL 15 SECONDS,
                        INTERVAL 15 SECONDS)) AS ts
    FROM running
    GROUP BY method, path, status
)
SELECT method, path, status, ticks.ts AS tick, value FROM ticks ASOF JOIN running USING (method, path, status, ts)
