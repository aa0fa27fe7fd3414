WITH raw AS (
    SELECT 'Jan' AS period, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS month_start, call_start, duration_seconds FROM calls_jan
    UNION ALL SELECT 'Feb', TIMESTAMPTZ '2026-02-01 00:00:00+00', call_start, duration_seconds FROM calls_feb
    UNION ALL SELECT 'March', TIMESTAMPTZ '2026-03-01 00:00:00+00', call_start, duration_seconds FROM calls_mar
), late AS (
    SELECT period, epoch_us(month_start) - epoch_us(call_start) AS us, duration_seconds FROM raw WHERE call_start < month_start
)
SELECT period, CAST((us + 86400000000 - 1) // 86400000000 AS INTEGER) AS days_late, count(*) AS calls,
       CAST(sum(duration_seconds) AS BIGINT) AS seconds
FROM late GROUP BY 1, 2
