-- views: ledger
SELECT CAST(call_start AT TIME ZONE 'UTC' AS DATE) AS day, country, count(*) AS calls,
       CAST(sum(client_minutes) AS BIGINT) AS billed_minutes,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_billing, CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS total_cost
FROM ledger WHERE status = 'ok' GROUP BY 1, 2
