WITH sales AS MATERIALIZED (
    SELECT t.dt AS paid_on, merchant_id, originator_id AS buyer,
           struct_pack(city_id, level_1_id, level_2_id, level_3_id, level_4_id, level_5_id,
                       level_6_id) AS chain,
           count(*) OVER (PARTITION BY t.dt, merchant_id) > 5 AS is_busy
    FROM {{current_transactions}} t
    JOIN {{merchant_chains}} c ON c.dt = t.dt AND merchant_id = affiliate_id
    WHERE affiliate_type = 'MERCHANT' AND order_status = 'SUCCESS'
), days AS (
    SELECT chain,
           unnest(generate_series(min(paid_on), DATE '2025-01-15', INTERVAL 1 DAY))::DATE AS dt
    FROM sales GROUP BY chain
), so_far AS (
    SELECT *, bool_or(paid_on = dt) OVER (PARTITION BY chain, dt, buyer) AS pays_today
    FROM days JOIN sales USING (chain) WHERE paid_on <= dt
)
SELECT dt, unnest(chain),
       count(DISTINCT buyer) FILTER (paid_on = dt) AS buyers,
       count(DISTINCT buyer) FILTER (paid_on >= date_trunc('week', dt)) AS buyers_week,
       count(DISTINCT buyer) FILTER (paid_on >= date_trunc('month', dt)) AS buyers_month,
       count(DISTINCT buyer) AS buyers_ever,
       count(DISTINCT buyer) FILTER (pays_today AND dt - paid_on = 1) AS retained_1d,
       count(DISTINCT buyer) FILTER (pays_today AND dt - paid_on = 7) AS retained_7d,
       count(DISTINCT buyer) FILTER (pays_today AND dt - paid_on = 15) AS retained_15d,
       count(DISTINCT buyer) FILTER (pays_today AND dt - paid_on = 30) AS retained_30d,
       count(DISTINCT merchant_id) FILTER (paid_on = dt) AS merchants,
       count(DISTINCT merchant_id) FILTER (paid_on = dt AND is_busy) AS busy_merchants,
       count(DISTINCT merchant_id) AS merchants_ever
FROM so_far
GROUP BY dt, chain
