-- views: staged, report_rules
SELECT s.customer, s.account_id, s.duration_seconds, s.called_from, car.vendor, car.country AS carrier_country,
       car.landline_rate, car.mobile_rate, car.number_type,
       CASE WHEN minimum > 0 AND duration_seconds <= minimum THEN minimum
            WHEN rounding = 'down' THEN duration_seconds - duration_seconds % step
            ELSE duration_seconds + ((minimum - duration_seconds) % step + step) % step
       END * CASE WHEN s.called_from = 'Mobile' THEN car.mobile_rate ELSE car.landline_rate END AS cost
FROM staged s JOIN carrier_rates car ON car.account_id = s.account_id LEFT JOIN report_rules r ON r.vendor = car.vendor
