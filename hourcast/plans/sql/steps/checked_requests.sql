WITH parsed AS (SELECT DISTINCT request_id, if(json_valid(body), body, 'null')::JSON AS j FROM api_payloads),
listed AS (
    SELECT request_id, generate_subscripts(points, 1) AS place, unnest(points) AS point
    FROM (SELECT request_id, json_extract(j, '$.series[*]') AS points FROM parsed)
),
points AS (
    SELECT request_id, place, try_cast(point ->> '$.y' AS DOUBLE) AS y,
           try_strptime(replace(point ->> '$.ds', 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ds,
           ds IS NOT NULL AND regexp_full_match(point ->> '$.ds', '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
               AND coalesce(json_type(point, '$.y'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS fine
    FROM listed
),
series AS (
    SELECT request_id, bool_and(fine) AS fine, max(ds) AS last_ds, coalesce(arg_max(y, (ds, place)), 0) AS yhat
    FROM points GROUP BY request_id
)
SELECT request_id, last_ds, yhat, try_cast(j ->> '$.h' AS INT) AS h,
       try_cast(j ->> '$.horizon_hours' AS INT) AS horizon_hours,
       coalesce(json_type(j, '$.horizon_hours'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AS horizon_hours_fine,
       CASE WHEN json_type(j) != 'OBJECT'
                 OR json_type(j, '$.h') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'invalid request'
            WHEN coalesce(j ->> '$.series', '[]') = '[]' THEN 'payload.series is required'
            WHEN fine IS NOT TRUE OR (h IS NULL AND (j ->> '$.h') IS NOT NULL) THEN 'invalid request'
       END AS error
FROM parsed LEFT JOIN series USING (request_id)
