-- views: report_costs
SELECT customer, account_id, duration_seconds, called_from, vendor, carrier_country, landline_rate, mobile_rate,
       CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS vendor_cost, count(*) AS calls
FROM report_costs GROUP BY customer, account_id, duration_seconds, called_from, vendor, carrier_country, landline_rate, mobile_rate
