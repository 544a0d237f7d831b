WITH payers AS (
    SELECT DISTINCT dt AS paid_on, unnest([record_type, 'ALL']) AS record_type, originator_id
    FROM {{current_transactions}} WHERE originator_id IS NOT NULL
), reached AS (
    SELECT *, paid_on + unnest(range(31))::INT AS dt FROM payers
)
SELECT dt, record_type, "window", count(DISTINCT originator_id) AS active_users
FROM reached, (VALUES ('day'), ('7d'), ('30d'), ('week'), ('month')) windows("window")
WHERE dt <= DATE '2025-01-15' AND paid_on >= CASE "window"
    WHEN 'day' THEN dt WHEN '7d' THEN dt - 6 WHEN '30d' THEN dt - 29
    WHEN 'week' THEN date_trunc('week', dt) ELSE date_trunc('month', dt) END
GROUP BY ALL
