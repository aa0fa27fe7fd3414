-- views: dated_ledger
SELECT period, status, count(*) AS calls, CAST(round(coalesce(sum(revenue), 0), 2) AS DECIMAL(38,2)) AS total_billing,
       CAST(round(coalesce(sum(cost), 0), 2) AS DECIMAL(38,2)) AS total_cost
FROM dated_ledger GROUP BY period, status
