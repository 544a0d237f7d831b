WITH counts AS (
    SELECT city AS city_id, create_time // 600 * 600 AS bucket_start, count(*) AS n
    FROM (SELECT *, unnest([city_id, 0]) AS city FROM {{current_orders}}) GROUP BY ALL
), cells AS (
    SELECT city_id, unnest(range(epoch(DATE '2024-11-25')::BIGINT - 3600,
                                 epoch(DATE '2025-01-16')::BIGINT - 3600, 600)) AS bucket_start
    FROM (SELECT city_id FROM counts UNION SELECT 0)
)
SELECT c.bucket_start, c.city_id, coalesce(this_week.n, 0) AS orders,
       coalesce(last_week.n, 0) AS baseline,
       CASE WHEN baseline >= 100 AND 5 * orders < baseline THEN 'large_drop'
            WHEN baseline < 100 AND baseline - orders > 40 THEN 'small_drop'
            WHEN c.city_id = 0 AND orders = 0 THEN 'no_data' END AS alert
FROM cells c
LEFT JOIN counts this_week USING (city_id, bucket_start)
LEFT JOIN counts last_week
    ON last_week.city_id = c.city_id AND last_week.bucket_start = c.bucket_start - 604800
WHERE alert IS NOT NULL
