WITH services AS (
    SELECT DISTINCT city_id,
           unnest([-1] || if(json_valid(serv_types), serv_types, '[]')::JSON::INT[]) AS serv_type
    FROM cities WHERE city_id <> 999001
), cells AS (
    SELECT *, unnest(range(epoch(DATE '2024-11-25')::BIGINT - 3600,
                           epoch(DATE '2025-01-16')::BIGINT - 3600, 600)) AS bucket_start
    FROM services WHERE serv_type IS NOT NULL
), o AS (
    SELECT * REPLACE (unnest([serv_type, -1]) AS serv_type) FROM {{current_orders}}
), created AS (
    SELECT create_time // 600 * 600 AS bucket_start, city_id, serv_type, count(*) AS n
    FROM o GROUP BY ALL
), arrived AS (
    SELECT arrive_time // 600 * 600 AS bucket_start, city_id, serv_type, count(*) AS n
    FROM o WHERE status IN (4, 5) GROUP BY ALL
)
SELECT bucket_start, city_id, serv_type, coalesce(created.n, 0) AS orders,
       coalesce(arrived.n, 0) AS finished,
       sum(finished) OVER (PARTITION BY city_id, serv_type, (bucket_start + 3600) // 86400
                           ORDER BY bucket_start)::BIGINT AS finished_today
FROM cells
LEFT JOIN created USING (bucket_start, city_id, serv_type)
LEFT JOIN arrived USING (bucket_start, city_id, serv_type)
