-- views: vendor_cost_groups
SELECT vendor, CAST(sum(vendor_cost) AS DECIMAL(38,2)) AS total_cost FROM vendor_cost_groups GROUP BY vendor
