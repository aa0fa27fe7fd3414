-- views: ledger
WITH d AS (
    SELECT customer, CAST(call_start AT TIME ZONE 'UTC' AS DATE) AS day, sum(revenue) AS revenue
    FROM ledger WHERE status = 'ok' GROUP BY 1, 2
), c AS (
    SELECT customer, day, sum(revenue) OVER (PARTITION BY customer ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM d
), t AS (SELECT * FROM (VALUES (100), (1000), (10000)) AS v(threshold)),
hit AS (
    SELECT c.customer, t.threshold, c.day, c.cum,
           row_number() OVER (PARTITION BY c.customer, t.threshold ORDER BY c.day) AS rn
    FROM c JOIN t ON c.cum >= t.threshold
)
SELECT customer, CAST(threshold AS INTEGER) AS threshold, day AS alert_day, CAST(round(cum, 2) AS DECIMAL(38,2)) AS billing_at_alert
FROM hit WHERE rn = 1
