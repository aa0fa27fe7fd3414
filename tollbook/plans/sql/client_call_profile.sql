-- views: ledger
SELECT customer, count(*) AS calls, avg(duration_seconds) AS avg_duration,
       sum(client_minutes) / count(*) AS minutes_per_call,
       CASE WHEN sum(client_minutes) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / sum(client_minutes) END AS revenue_per_minute,
       max(duration_seconds) AS max_duration
FROM ledger WHERE status = 'ok' GROUP BY customer
