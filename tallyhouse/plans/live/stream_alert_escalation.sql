WITH counts AS (
    SELECT metric, epoch_ms(update_time) // 600000 * 600 AS bucket_start,
           count(DISTINCT order_no) AS n
    FROM (SELECT *, unnest([record_type, 'ALL']) AS metric FROM wallet_records)
    WHERE order_status = 'SUCCESS' GROUP BY ALL
), series AS (
    SELECT metric, bucket_start, coalesce(n, 0) AS observed
    FROM (SELECT metric, unnest(range(min(bucket_start), max(bucket_start), 600)) AS bucket_start
          FROM counts GROUP BY metric)
    LEFT JOIN counts USING (metric, bucket_start)
), judged AS (
    SELECT *,
           lag(observed, 1008, observed) OVER (PARTITION BY metric ORDER BY bucket_start)
               AS baseline,
           CASE WHEN observed < baseline // 2 THEN 'low'
                WHEN observed > 3 * baseline // 2 THEN 'high' END AS direction
    FROM series
), runs AS (
    SELECT *, count(*) FILTER (direction IS NULL) OVER (PARTITION BY metric ORDER BY bucket_start)
                  AS healthy_so_far
    FROM judged
)
SELECT metric, bucket_start, observed, baseline, direction,
       row_number() OVER (PARTITION BY metric, healthy_so_far ORDER BY bucket_start)::INT
           AS run_length,
       if(run_length >= 4, 2, 1) AS alert_level
FROM runs
WHERE direction IS NOT NULL
