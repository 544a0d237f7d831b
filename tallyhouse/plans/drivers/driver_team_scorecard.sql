WITH m AS (
    SELECT *,
           list_min([n FOR n IN range(2, length(team_name) + 1)
                       IF team_name[n] BETWEEN '0' AND '9']) AS digit_at,
           (SELECT count(*) FROM {{current_orders}} o
            WHERE o.driver_id = d.driver_id AND o.dt = d.dt AND status IN (4, 5)) AS trips
    FROM {{driver_days}} d
    WHERE team_name IS NOT NULL AND register_time > 0
)
SELECT dt, city_id, if(digit_at > 2, left(team_name, digit_at - 2), team_name) AS team,
       count(*) AS members,
       count(*) FILTER (epoch_ms((register_time + 3600) * 1000)::DATE = dt) AS new_members,
       count(*) FILTER (trips >= 1) AS active_members,
       count(*) FILTER (trips >= 5) AS five_trip_members,
       (members - active_members) / members AS silent_share,
       sum(trips) / greatest(active_members, 1) AS trips_per_active
FROM m
GROUP BY dt, city_id, team
