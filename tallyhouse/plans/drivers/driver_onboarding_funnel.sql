WITH applicant AS (
    SELECT *, regexp_replace(trim(promoter_phone, ' '), '^\+999', '') AS national
    FROM driver_snapshots
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY dt DESC) = 1
), reached AS (
    SELECT coalesce(signup_channel, '-') AS signup_channel,
           (SELECT coalesce(min(staff_id), 0) FROM staff_snapshots s
            WHERE s.dt = (SELECT max(dt) FROM staff_snapshots)
              AND mobile = if(length(national) = 10, '0', '') || national) AS promoter,
           unnest(['signup', 'documents', 'training', 'register']) AS stage,
           unnest([signup_time, documents_time, training_time, register_time]) AS reached_at
    FROM applicant
)
SELECT epoch_ms((reached_at + 3600) * 1000)::DATE AS dt, stage, signup_channel,
       coalesce(promoter, -10000) AS promoter_id, count(*) AS applicants
FROM reached
WHERE reached_at > 0
GROUP BY dt, stage, signup_channel, ROLLUP (promoter)
