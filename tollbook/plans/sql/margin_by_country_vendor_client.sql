-- views: account_billing, vendor_cost_groups
WITH t AS (
    SELECT cli.country, car.vendor, b.customer, sum(b.total_billing) AS billing, sum(c.vendor_cost) AS cost
    FROM account_billing b JOIN vendor_cost_groups c ON b.customer = c.customer
    JOIN client_rates cli ON cli.account_id = b.account_id
    JOIN carrier_rates car ON car.account_id = b.account_id
    GROUP BY cli.country, car.vendor, b.customer
), x AS (SELECT *, CAST(billing * 100 AS HUGEINT) AS bc, CAST((billing - cost) * 100 AS HUGEINT) AS nc FROM t)
SELECT country, vendor, customer, CAST(round(billing, 2) AS DECIMAL(38,2)) AS total_billing, CAST(round(cost, 2) AS DECIMAL(38,2)) AS total_cost,
       CASE WHEN billing = 0 THEN CAST(0 AS DECIMAL(38,2)) ELSE CASE WHEN bc <> 0 THEN CAST(sign(nc) * sign(bc) * ((20000 * abs(nc) + abs(bc)) // (2 * abs(bc))) / 100 AS DECIMAL(38,2)) END END AS gross_margin_percentage
FROM x
