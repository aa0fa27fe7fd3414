-- views: ledger
SELECT CAST(hour(call_start AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CASE WHEN called_from = 'Mobile' THEN 'mobile' ELSE 'landline' END AS origin,
       count(*) AS calls, CAST(sum(duration_seconds) AS BIGINT) AS seconds,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_billing,
       count(*) / (SELECT count(*) FROM ledger WHERE status = 'ok') AS share_of_calls
FROM ledger WHERE status = 'ok' GROUP BY 1, 2
