-- views: ledger
SELECT customer, count(*) FILTER (WHERE called_from = 'Mobile') AS mobile_calls,
       count(*) FILTER (WHERE called_from IS NULL OR called_from <> 'Mobile') AS other_calls,
       CAST(round(sum(revenue) FILTER (WHERE called_from = 'Mobile'), 2) AS DECIMAL(38,2)) AS mobile_revenue,
       CAST(round(sum(revenue) FILTER (WHERE called_from IS NULL OR called_from <> 'Mobile'), 2) AS DECIMAL(38,2)) AS other_revenue,
       count(*) FILTER (WHERE called_from = 'Mobile') / count(*) AS mobile_call_share
FROM ledger WHERE status = 'ok' GROUP BY customer
