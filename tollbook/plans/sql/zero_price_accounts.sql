-- views: ledger
SELECT account_id, min(customer) AS customer, count(*) AS calls, CAST(sum(client_minutes) AS BIGINT) AS billable_minutes,
       CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS total_cost
FROM ledger WHERE status = 'ok' GROUP BY account_id HAVING sum(revenue) = 0 AND sum(cost) <> 0
