WITH seen AS (
    SELECT coalesce(common.app_name, '-') AS app_name,
           coalesce(lower(common.platform), '-') AS platform,
           common.app_version, nullif(common.user_id, '') AS user_id, received_at,
           DATE '2025-01-15' - (received_at + INTERVAL 1 HOUR)::DATE AS days_ago
    FROM app_uploads
)
SELECT app_name, platform, app_version, min(received_at) AS first_seen,
       count(DISTINCT user_id) AS users_all,
       count(DISTINCT user_id) FILTER (days_ago < 1) AS users_1d,
       count(DISTINCT user_id) FILTER (days_ago < 7) AS users_7d,
       count(DISTINCT user_id) FILTER (days_ago < 30) AS users_30d
FROM seen
WHERE app_version <> '' AND days_ago >= 0
GROUP BY ALL
