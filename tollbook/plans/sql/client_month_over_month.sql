-- views: ledger
WITH t AS (
    SELECT customer,
           coalesce(round(sum(revenue) FILTER (WHERE period = 'Jan'), 2), 0) AS jan_billing,
           coalesce(round(sum(revenue) FILTER (WHERE period = 'Feb'), 2), 0) AS feb_billing,
           coalesce(round(sum(revenue) FILTER (WHERE period = 'March'), 2), 0) AS march_billing
    FROM ledger WHERE status = 'ok' GROUP BY customer
), x AS (SELECT *, CAST(feb_billing * 100 AS HUGEINT) AS bc, CAST((march_billing - feb_billing) * 100 AS HUGEINT) AS nc FROM t)
SELECT customer, CAST(jan_billing AS DECIMAL(38,2)) AS jan_billing, CAST(feb_billing AS DECIMAL(38,2)) AS feb_billing,
       CAST(march_billing AS DECIMAL(38,2)) AS march_billing,
       CAST(feb_billing - jan_billing AS DECIMAL(38,2)) AS feb_change, CAST(march_billing - feb_billing AS DECIMAL(38,2)) AS march_change,
       CASE WHEN bc <> 0 THEN CAST(sign(nc) * sign(bc) * ((20000 * abs(nc) + abs(bc)) // (2 * abs(bc))) / 100 AS DECIMAL(38,2)) END AS march_growth_pct
FROM x
