-- Every row of the call files with the terms of its account's carrier card.
WITH raw AS (
    SELECT * FROM calls_jan UNION ALL SELECT * FROM calls_feb UNION ALL SELECT * FROM calls_mar
)
SELECT raw.*, car.n AS carrier_rows, car.vendor, car.mobile_rate AS car_mobile, car.landline_rate AS car_landline,
       (SELECT count(*) FROM client_rates c WHERE c.account_id = raw.account_id) AS client_rows
FROM raw JOIN (
    SELECT account_id, count(*) AS n, max(vendor) AS vendor, max(mobile_rate) AS mobile_rate, max(landline_rate) AS landline_rate
    FROM carrier_rates GROUP BY account_id
) car ON car.account_id = raw.account_id
