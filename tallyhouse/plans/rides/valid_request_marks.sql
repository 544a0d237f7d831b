WITH paired AS (
    SELECT *, lead(create_time) OVER w - create_time AS gap_secs,
           lead(start_lat) OVER w AS next_start_lat, lead(start_lng) OVER w AS next_start_lng,
           lead(end_lat) OVER w AS next_end_lat, lead(end_lng) OVER w AS next_end_lng
    FROM {{current_orders}}
    WINDOW w AS (PARTITION BY user_id, dt ORDER BY create_time, id)
)
SELECT id AS order_id, gap_secs,
       2 * 6378137 * asin(sqrt(
           sin(radians(next_start_lat - start_lat) / 2) ^ 2
           + cos(radians(start_lat)) * cos(radians(next_start_lat))
             * sin(radians(next_start_lng - start_lng) / 2) ^ 2)) AS start_metres,
       2 * 6378137 * asin(sqrt(
           sin(radians(next_end_lat - end_lat) / 2) ^ 2
           + cos(radians(end_lat)) * cos(radians(next_end_lat))
             * sin(radians(next_end_lng - end_lng) / 2) ^ 2)) AS end_metres,
       if(status NOT IN (4, 5) AND gap_secs <= 1800
          AND start_metres <= 1000 AND end_metres <= 1000, 0, 1) AS is_valid
FROM paired
