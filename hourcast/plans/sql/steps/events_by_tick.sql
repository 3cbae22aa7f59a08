-- with: events
SELECT * FROM (
    SELECT *, unnest(generate_series(tick_before, tick_before + INTERVAL 5 MINUTES, INTERVAL 15 SECONDS)) AS tick
    FROM events
)
WHERE ts > tick - INTERVAL 5 MINUTES AND ts <= tick
