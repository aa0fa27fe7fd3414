-- views: ledger
WITH l AS (SELECT *, strftime(call_start AT TIME ZONE 'UTC', '%Y-%m') AS call_month FROM ledger WHERE status = 'ok')
SELECT customer, call_month, row_number() OVER w AS line_no, call_start, account_id, called_from, duration_seconds, client_minutes,
       revenue AS charge, CAST(coalesce(sum(revenue) OVER w, 0) AS DECIMAL(38,6)) AS balance
FROM l
WINDOW w AS (PARTITION BY customer, call_month ORDER BY call_start, account_id NULLS FIRST, duration_seconds NULLS FIRST, called_from NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
