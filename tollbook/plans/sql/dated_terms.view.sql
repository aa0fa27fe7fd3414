-- views: staged
WITH cli AS (
    SELECT account_id, effective_from, count(*) AS n, max(country) AS country,
           max(mobile_rate) AS mobile_rate, max(landline_rate) AS landline_rate
    FROM client_rate_history GROUP BY account_id, effective_from
), car AS (
    SELECT account_id, effective_from, count(*) AS n, max(vendor) AS vendor, max(country) AS country,
           max(number_type) AS number_type, max(mobile_rate) AS mobile_rate, max(landline_rate) AS landline_rate
    FROM carrier_rate_history GROUP BY account_id, effective_from
), calls AS (
    SELECT s.*,
           (SELECT max(h.effective_from) FROM client_rate_history h
            WHERE h.account_id = s.account_id AND h.effective_from <= CAST(s.call_start AT TIME ZONE 'UTC' AS DATE)) AS client_from,
           (SELECT max(h.effective_from) FROM carrier_rate_history h
            WHERE h.account_id = s.account_id AND h.effective_from <= CAST(s.call_start AT TIME ZONE 'UTC' AS DATE)) AS carrier_from
    FROM staged s
)
SELECT s.*, cli.n AS client_rows, car.n AS carrier_rows,
       CASE WHEN cli.n = 1 THEN cli.country END AS country,
       CASE WHEN car.n = 1 THEN car.vendor END AS vendor,
       CASE WHEN car.n = 1 THEN car.country END AS carrier_country,
       CASE WHEN car.n = 1 THEN car.number_type END AS number_type,
       CASE WHEN cli.n = 1 THEN cli.mobile_rate END AS cli_mobile,
       CASE WHEN cli.n = 1 THEN cli.landline_rate END AS cli_landline,
       CASE WHEN car.n = 1 THEN car.mobile_rate END AS car_mobile,
       CASE WHEN car.n = 1 THEN car.landline_rate END AS car_landline
FROM calls s
LEFT JOIN cli ON cli.account_id = s.account_id AND cli.effective_from = s.client_from
LEFT JOIN car ON car.account_id = s.account_id AND car.effective_from = s.carrier_from
