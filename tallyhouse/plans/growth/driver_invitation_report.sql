WITH latest AS (
    SELECT *, date_trunc('month', dt)::DATE AS month_start FROM driver_snapshots
    QUALIFY row_number() OVER (PARTITION BY driver_id, month_start ORDER BY dt DESC) = 1
), drivers AS (
    SELECT *, date_trunc('month', epoch_ms((signup_time + 3600) * 1000)) = month_start AS recruit,
           recruit AND register_time > 0 AS passed, signup_channel = 'friend' AS friend,
           (SELECT sum(coalesce(award, 0)) FROM driver_invitations
            WHERE inviter_id = l.driver_id AND is_void = 0
              AND date_trunc('month', epoch_ms((invite_time + 3600) * 1000)) = month_start)
               AS award,
           (SELECT count(*) FROM {{current_orders}} o
            WHERE o.driver_id = l.driver_id AND status IN (4, 5)
              AND date_trunc('month', o.dt) = month_start) AS trips
    FROM latest l WHERE city_id <> 999001
)
SELECT month_start, city_id, serv_type, coalesce(sum(award), 0)::DECIMAL(20, 2) AS awards,
       count(*) FILTER (recruit) AS recruits, count(*) FILTER (passed) AS approved,
       sum(if(passed, trips, 0))::BIGINT AS approved_trips,
       count(*) FILTER (recruit AND friend) AS invited,
       count(*) FILTER (passed AND friend) AS invited_approved,
       sum(if(passed AND friend, trips, 0))::BIGINT AS invited_trips
FROM drivers
WHERE recruit OR award IS NOT NULL
GROUP BY ALL
