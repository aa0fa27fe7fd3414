-- views: ledger
SELECT vendor, date_trunc('hour', call_start AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', call_start AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       count(*) AS calls, CAST(sum(billed_seconds) AS BIGINT) AS billed_seconds,
       CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS total_cost
FROM ledger WHERE status = 'ok' GROUP BY 1, 2, 3
