-- views: ledger
SELECT customer, strftime(call_start AT TIME ZONE 'UTC', '%Y-%m') AS call_month, count(*) AS calls,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_billing, CAST(count(DISTINCT period) AS INTEGER) AS revisions
FROM ledger WHERE status = 'ok' GROUP BY 1, 2
