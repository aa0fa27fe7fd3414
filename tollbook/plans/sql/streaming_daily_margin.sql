-- views: ledger
WITH t AS (
    SELECT CAST(call_start AT TIME ZONE 'UTC' AS DATE) AS day, country, count(*) AS calls,
           CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_billing, CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS total_cost
    FROM ledger WHERE status = 'ok' GROUP BY 1, 2
), x AS (SELECT *, CAST(total_billing * 100 AS HUGEINT) AS bc, CAST((total_billing - total_cost) * 100 AS HUGEINT) AS nc FROM t)
SELECT day, country, calls, total_billing, total_cost, CASE WHEN bc <> 0 THEN CAST(sign(nc) * sign(bc) * ((20000 * abs(nc) + abs(bc)) // (2 * abs(bc))) / 100 AS DECIMAL(38,2)) END AS gross_margin_percentage FROM x
