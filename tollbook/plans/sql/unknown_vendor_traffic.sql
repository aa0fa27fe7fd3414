-- views: staged
SELECT car.vendor, count(*) AS calls, CAST(coalesce(sum(s.duration_seconds), 0) AS BIGINT) AS seconds,
       count(DISTINCT s.account_id) AS accounts, count(DISTINCT s.customer) AS customers
FROM staged s JOIN carrier_rates car ON car.account_id = s.account_id
WHERE car.vendor IS NULL OR car.vendor NOT IN (SELECT vendor FROM vendor_rules)
GROUP BY car.vendor
