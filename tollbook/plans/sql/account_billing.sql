-- views: staged
SELECT s.customer, s.account_id, c.country,
       CAST(round(sum(((s.duration_seconds + ((-s.duration_seconds) % 60 + 60) % 60) // 60)
                      * CASE WHEN s.called_from = 'Mobile' THEN c.mobile_rate ELSE c.landline_rate END), 2) AS DECIMAL(38,2)) AS total_billing,
       count(*) AS calls
FROM staged s JOIN client_rates c ON c.account_id = s.account_id
GROUP BY s.customer, s.account_id, c.country
