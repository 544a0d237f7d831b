WITH m AS (
    SELECT dt, split_part(event_name, '_', 2) AS stage, order_id, j,
           (j -> 'driver_ids')::BIGINT[] AS ids, (j -> 'distances')::BIGINT[] AS distances
    FROM {{messages_per_order}}
), drivers AS (
    SELECT *, unnest(ids) AS driver_id, 0 AS distance FROM m WHERE stage = 'chose'
    UNION ALL
    SELECT * EXCLUDE (n), ids[n], distances[n]
    FROM (SELECT *, unnest(generate_series(1, len(ids))) AS n FROM m WHERE stage = 'assign')
    WHERE n <= len(distances)
    UNION ALL
    SELECT *, (j ->> 'driver_id')::BIGINT, if(stage = 'push', (j ->> 'distance')::BIGINT, 0)
    FROM m WHERE stage IN ('filter', 'push')
)
SELECT dt, stage, order_id, driver_id,
       (j ->> 'city_id')::BIGINT AS city_id,
       (j ->> 'round')::BIGINT AS order_round,
       coalesce(distance, 0) AS distance,
       coalesce(if(stage = 'push', (j ->> 'success')::BIGINT, 0), 0) AS success,
       coalesce(if(stage = 'filter', j ->> 'reason', ''), '') AS reason
FROM drivers
WHERE order_id IS NOT NULL AND driver_id IS NOT NULL
