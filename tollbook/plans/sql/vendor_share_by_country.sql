-- views: ledger
WITH t AS (
    SELECT country, vendor, count(*) AS calls, sum(billed_seconds) AS billed, sum(cost) AS cost
    FROM ledger WHERE status = 'ok' GROUP BY country, vendor
)
SELECT country, vendor, calls, CAST(billed AS BIGINT) AS billed_seconds, CAST(round(cost, 2) AS DECIMAL(38,2)) AS total_cost,
       calls / sum(calls) OVER (PARTITION BY country) AS call_share,
       CASE WHEN sum(cost) OVER (PARTITION BY country) <> 0 THEN CAST(cost AS DOUBLE) / CAST(sum(cost) OVER (PARTITION BY country) AS DOUBLE) END AS cost_share
FROM t
