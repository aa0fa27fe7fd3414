-- views: ledger
SELECT account_id, min(customer) AS customer, max(vendor) AS vendor,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_billing, CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS total_cost,
       CAST(round(sum(cost) - sum(revenue), 2) AS DECIMAL(38,2)) AS loss, count(*) AS calls
FROM ledger WHERE status = 'ok' GROUP BY account_id HAVING sum(cost) > sum(revenue)
