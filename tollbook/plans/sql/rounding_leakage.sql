-- views: report_costs
WITH c AS (
    SELECT vendor, sum(cost) AS exact_cost, round(sum(cost), 2) AS vendor_cost
    FROM report_costs GROUP BY customer, account_id, duration_seconds, called_from, vendor, carrier_country, landline_rate, mobile_rate
)
SELECT vendor,
       CAST(sum(vendor_cost) AS DECIMAL(38,6)) AS rounded_cost,
       CAST(sum(exact_cost) AS DECIMAL(38,6)) AS exact_cost,
       CAST(sum(vendor_cost) - sum(exact_cost) AS DECIMAL(38,6)) AS leakage,
       count(*) FILTER (WHERE exact_cost > -0.005 AND exact_cost < 0.005 AND vendor_cost = 0) AS vanished_groups
FROM c GROUP BY vendor
