-- views: ledger
SELECT strftime(call_start AT TIME ZONE 'UTC', '%Y-%m') AS call_month, period, count(*) AS calls,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_billing, CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS total_cost
FROM ledger WHERE status = 'ok' GROUP BY 1, 2
