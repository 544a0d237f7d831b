WITH sent AS (SELECT *, epoch_ms((invite_time + 3600) * 1000)::DATE AS day FROM user_invitations),
rides AS (SELECT user_id AS rider, dt AS day, status IN (4, 5) AS finished FROM {{current_orders}}),
members AS (
    SELECT d.dt, u.city_id,
           EXISTS (FROM sent WHERE inviter_id = user_id AND day = d.dt) AS invites,
           EXISTS (FROM sent WHERE invitee_id = user_id AND day = d.dt) AS is_invited,
           EXISTS (FROM sent WHERE invitee_id = user_id AND day <= d.dt) AS was_invited,
           (SELECT sum(award) FROM sent WHERE inviter_id = user_id AND day = d.dt) AS award,
           (SELECT min(day) FROM rides WHERE rider = user_id AND finished) AS first_finish,
           (SELECT count(*) FROM rides WHERE rider = user_id AND day <= d.dt) AS orders,
           (SELECT count(*) FROM rides WHERE rider = user_id AND day <= d.dt AND finished) AS trips
    FROM {{reporting_days}} d JOIN {{current_users}} u ON register_dt <= d.dt
    WHERE u.city_id < 999001
)
SELECT dt, city_id, count(*) FILTER (invites) AS inviters, count(*) FILTER (is_invited) AS invitees,
       coalesce(sum(award), 0)::DECIMAL(20, 2) AS awards,
       count(*) FILTER (was_invited AND first_finish = dt) AS first_finishers,
       sum(if(was_invited, orders, 0))::BIGINT AS orders_to_date,
       sum(if(was_invited, trips, 0))::BIGINT AS finished_to_date
FROM members
GROUP BY ALL
