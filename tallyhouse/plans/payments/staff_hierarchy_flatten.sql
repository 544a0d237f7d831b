SELECT dt, staff_id, arg_min(member_level, distance) AS job_level,
       arg_min(member_id, distance) FILTER (member_level = 1) AS level_1_id,
       arg_min(member_id, distance) FILTER (member_level = 2) AS level_2_id,
       arg_min(member_id, distance) FILTER (member_level = 3) AS level_3_id,
       arg_min(member_id, distance) FILTER (member_level = 4) AS level_4_id,
       arg_min(member_id, distance) FILTER (member_level = 5) AS level_5_id,
       arg_min(member_id, distance) FILTER (member_level = 6) AS level_6_id
FROM {{staff_chains}}
GROUP BY dt, staff_id
