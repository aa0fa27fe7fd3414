-- views: account_billing, vendor_cost_groups
WITH bs AS (SELECT customer, count(*) AS n, sum(total_billing) AS s FROM account_billing GROUP BY customer),
cs AS (SELECT customer, count(*) AS n, sum(vendor_cost) AS s FROM vendor_cost_groups GROUP BY customer)
SELECT coalesce(bs.customer, cs.customer) AS customer,
       coalesce(bs.n, 0) AS billing_rows, coalesce(cs.n, 0) AS cost_rows, coalesce(bs.n, 0) * coalesce(cs.n, 0) AS pairs,
       CAST(bs.s AS DECIMAL(38,2)) AS true_billing,
       CAST(CASE WHEN bs.n IS NULL OR cs.n IS NULL THEN 0 ELSE bs.s * cs.n END AS DECIMAL(38,2)) AS reported_billing,
       CAST(cs.s AS DECIMAL(38,2)) AS true_cost,
       CAST(CASE WHEN bs.n IS NULL OR cs.n IS NULL THEN 0 ELSE cs.s * bs.n END AS DECIMAL(38,2)) AS reported_cost
FROM bs FULL OUTER JOIN cs ON bs.customer = cs.customer
