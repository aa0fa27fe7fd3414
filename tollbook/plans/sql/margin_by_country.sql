-- views: account_billing, vendor_cost_groups
WITH t AS (
    SELECT b.country, sum(b.total_billing) AS billing, sum(c.vendor_cost) AS cost
    FROM account_billing b JOIN vendor_cost_groups c ON b.customer = c.customer GROUP BY b.country
), x AS (SELECT *, CAST(billing * 100 AS HUGEINT) AS bc, CAST((billing - cost) * 100 AS HUGEINT) AS nc FROM t)
SELECT country, CAST(round(billing, 2) AS DECIMAL(38,2)) AS total_billing, CAST(round(cost, 2) AS DECIMAL(38,2)) AS total_cost,
       CASE WHEN bc <> 0 THEN CAST(sign(nc) * sign(bc) * ((20000 * abs(nc) + abs(bc)) // (2 * abs(bc))) / 100 AS DECIMAL(38,2)) END AS gross_margin_percentage
FROM x
