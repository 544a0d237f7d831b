WITH clock AS (
    SELECT range AS bucket, max(range) OVER () + 600 AS clock_end FROM range(
        epoch(TIMESTAMP '2024-11-24 23:00:00')::BIGINT,
        epoch(TIMESTAMP '2025-01-16 01:00:00')::BIGINT,
        600)
), heard AS (
    SELECT DISTINCT feed, unnest([own, 'ALL']) AS channel, bucket FROM (
        SELECT 'rides' AS feed, coalesce(city_id::VARCHAR, '-') AS own, __ts_ms AS ms
        FROM ride_order_log
        UNION ALL SELECT 'payments', record_type, epoch_us(update_time) // 1000 FROM wallet_records
    ) JOIN clock ON bucket = ms // 600000 * 600
), watched AS (
    SELECT feed, channel, min(bucket) AS since FROM (
        SELECT feed, channel, bucket FROM heard
        UNION ALL VALUES ('rides', 'ALL', 0), ('payments', 'ALL', 0)
    ) GROUP BY ALL
), silent AS (
    SELECT feed, channel, bucket, clock_end,
           bucket // 600 - row_number() OVER (PARTITION BY feed, channel ORDER BY bucket) AS run
    FROM (FROM watched, clock WHERE bucket >= since) ANTI JOIN heard USING (feed, channel, bucket)
)
SELECT feed, channel, min(bucket) AS outage_start, max(bucket) + 600 AS outage_end,
       count(*)::INT AS silent_buckets, if(count(*) >= 4, 2, 1) AS alert_level,
       if(count(*) >= 4, min(bucket) + 2400, NULL) AS escalated_at,
       max(bucket) + 600 = max(clock_end) AS is_open
FROM silent
GROUP BY feed, channel, run
