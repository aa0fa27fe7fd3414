-- views: ledger
SELECT vendor, strftime(call_start AT TIME ZONE 'UTC', '%Y-%m') AS call_month, count(*) AS calls,
       CAST(sum(billed_seconds) AS BIGINT) AS billed_seconds, CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS total_cost
FROM ledger WHERE status = 'ok' GROUP BY 1, 2
