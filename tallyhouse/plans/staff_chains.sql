WITH RECURSIVE chain AS (
    SELECT dt, staff_id, staff_id AS member_id, job_level AS member_level, leader_id, 0 AS distance
    FROM staff_snapshots WHERE job_level > 0
    UNION ALL
    SELECT c.dt, c.staff_id, s.staff_id, s.job_level, s.leader_id, c.distance + 1
    FROM chain c JOIN staff_snapshots s ON s.dt = c.dt AND s.staff_id = c.leader_id
    WHERE s.job_level > 0 AND c.leader_id <> 0 AND c.distance < 5
)
SELECT * FROM chain
