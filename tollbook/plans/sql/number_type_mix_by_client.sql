-- views: ledger
WITH t AS (
    SELECT customer, number_type, count(*) AS calls, sum(revenue) AS revenue, sum(cost) AS cost
    FROM ledger WHERE status = 'ok' GROUP BY customer, number_type
)
SELECT customer, number_type, calls, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_billing,
       CAST(round(cost, 2) AS DECIMAL(38,2)) AS total_cost,
       CASE WHEN sum(revenue) OVER (PARTITION BY customer) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY customer) AS DOUBLE) END AS revenue_share
FROM t
