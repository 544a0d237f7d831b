WITH legs AS (
    SELECT * REPLACE (coalesce(nullif(scenario, ''), '-') AS scenario) FROM {{transaction_legs}}
), firsts AS (
    SELECT user_id, dt AS first_dt, scenario AS first_scenario, amount >= 10000 AS large_first
    FROM legs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, order_no) = 1
)
SELECT first_dt, first_scenario, large_first, scenario,
       count(DISTINCT user_id) FILTER (dt = first_dt) AS users_0,
       count(DISTINCT user_id) FILTER (dt - first_dt = 1) AS users_1,
       count(DISTINCT user_id) FILTER (dt - first_dt BETWEEN 1 AND 7) AS users_7,
       count(DISTINCT user_id) FILTER (dt - first_dt BETWEEN 1 AND 15) AS users_15,
       count(DISTINCT user_id) FILTER (dt - first_dt BETWEEN 1 AND 30) AS users_30
FROM legs JOIN firsts USING (user_id)
WHERE order_status = 'SUCCESS' AND dt - first_dt BETWEEN 0 AND 30
GROUP BY ALL
