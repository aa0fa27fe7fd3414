-- views: ledger
SELECT period, customer, account_id, CASE WHEN called_from = 'Mobile' THEN 'mobile' ELSE 'landline' END AS origin,
       country, vendor, number_type, count(*) AS calls, CAST(sum(client_minutes) AS BIGINT) AS client_minutes,
       CAST(sum(billed_seconds) AS BIGINT) AS billed_seconds, sum(revenue) AS revenue, sum(cost) AS cost
FROM ledger WHERE status = 'ok' GROUP BY ALL
