-- views: account_billing_by_origin, vendor_cost_groups_by_type
WITH t AS (
    SELECT c.number_type, sum(b.total_billing) AS billing, sum(c.vendor_cost) AS cost
    FROM account_billing_by_origin b JOIN vendor_cost_groups_by_type c ON b.customer = c.customer GROUP BY c.number_type
), x AS (SELECT *, CAST(billing * 100 AS HUGEINT) AS bc, CAST((billing - cost) * 100 AS HUGEINT) AS nc FROM t)
SELECT number_type, CAST(round(billing, 2) AS DECIMAL(38,2)) AS total_billing, CAST(round(cost, 2) AS DECIMAL(38,2)) AS total_cost,
       CASE WHEN billing = 0 THEN CAST(0 AS DECIMAL(38,2)) ELSE CASE WHEN bc <> 0 THEN CAST(sign(nc) * sign(bc) * ((20000 * abs(nc) + abs(bc)) // (2 * abs(bc))) / 100 AS DECIMAL(38,2)) END END AS gross_margin_percentage
FROM x
