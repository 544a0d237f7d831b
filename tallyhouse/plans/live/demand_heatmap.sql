WITH nearby_rows AS (
    SELECT *, round(start_lat / 0.0075)::BIGINT + unnest([-1, 0, 1]) AS r
    FROM {{current_orders}} WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL
), nearby_cells AS (
    SELECT *, round(start_lng / (0.005 * sqrt(3)) - r / 2)::BIGINT + unnest([-1, 0, 1]) AS q
    FROM nearby_rows
), o AS (
    SELECT * FROM nearby_cells
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY (start_lng - 0.005 * sqrt(3) * (q + r / 2)) ^ 2 + (start_lat - 0.0075 * r) ^ 2, r)
)
SELECT sec // 120 * 120 AS frame_start, q, r, count(*) FILTER (NOT is_cancel) AS requests,
       count(*) FILTER (is_cancel) AS cancels, requests + 5 * cancels AS weight
FROM (SELECT q, r, create_time AS sec, false AS is_cancel FROM o
      UNION ALL SELECT q, r, cancel_time, true FROM o WHERE status = 6 AND cancel_time > 0)
GROUP BY frame_start, q, r
