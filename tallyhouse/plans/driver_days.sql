SELECT *,
       [s FOR s IN coalesce(online_slots, [])
          IF regexp_full_match(s, '[0-9]{1,4}\|[0-9]{1,4}')] AS good,
       60 * coalesce(list_sum([split_part(s, '|', 1)::BIGINT FOR s IN good]), 0)::BIGINT
           AS online_secs,
       60 * coalesce(list_sum([split_part(s, '|', 2)::BIGINT FOR s IN good]), 0)::BIGINT
           AS on_order_secs
FROM (SELECT DISTINCT * FROM driver_snapshots)
