-- views: ledger
WITH b AS (
    SELECT vendor,
           CASE WHEN duration_seconds IS NULL THEN 'null' WHEN duration_seconds < 0 THEN 'negative'
                WHEN duration_seconds = 0 THEN 'zero' WHEN duration_seconds <= 6 THEN '1-6'
                WHEN duration_seconds <= 30 THEN '7-30' WHEN duration_seconds <= 60 THEN '31-60'
                WHEN duration_seconds <= 300 THEN '61-300' WHEN duration_seconds <= 1800 THEN '301-1800'
                WHEN duration_seconds <= 3600 THEN '1801-3600' ELSE '3601+' END AS bucket
    FROM ledger WHERE status IN ('ok', 'unknown_vendor', 'no_duration')
), c AS (SELECT vendor, bucket, count(*) AS calls FROM b GROUP BY vendor, bucket)
SELECT vendor, bucket, calls, calls / sum(calls) OVER (PARTITION BY vendor) AS share FROM c
