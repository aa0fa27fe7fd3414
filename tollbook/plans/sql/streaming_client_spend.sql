-- views: ledger
SELECT customer, count(*) AS calls, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_billing,
       CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS total_cost, max(call_start) AS last_call_start
FROM ledger WHERE status = 'ok' GROUP BY customer
