WITH hits AS (
    SELECT (j ->> 'order_id')::BIGINT AS id, unnest((j -> 'tag_ids')::VARCHAR[]) AS hit
    FROM {{valid_messages}} WHERE event_name = 'order_risk_tags'
)
SELECT dt, coalesce(hit, 'ALL') AS tag, coalesce(o.city_id, -10000) AS city_id,
       coalesce(o.serv_type, -10000) AS serv_type,
       count(DISTINCT id) AS orders, count(DISTINCT id) FILTER (status IN (4, 5)) AS finished
FROM {{current_orders}} o JOIN hits USING (id)
WHERE hit IS NOT NULL
GROUP BY dt, CUBE (hit, o.city_id, o.serv_type)
