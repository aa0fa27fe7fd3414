WITH cli AS (
    SELECT account_id, count(*) AS client_rows,
           count(DISTINCT (country, mobile_rate, landline_rate)) > 1 AS client_conflict,
           bool_or(mobile_rate = 0 AND landline_rate = 0) AS zero_price,
           bool_or(mobile_rate IS NULL OR landline_rate IS NULL) AS client_null
    FROM client_rates GROUP BY account_id
), car AS (
    SELECT account_id, count(*) AS carrier_rows,
           count(DISTINCT (vendor, country, number_type, mobile_rate, landline_rate)) > 1 AS carrier_conflict,
           bool_or(mobile_rate IS NULL OR landline_rate IS NULL) AS carrier_null,
           bool_or(vendor IS NULL OR vendor NOT IN (SELECT vendor FROM vendor_rules)) AS unruled_vendor
    FROM carrier_rates GROUP BY account_id
), calls AS (
    SELECT account_id, count(*) AS calls FROM (
        SELECT account_id FROM calls_jan UNION ALL SELECT account_id FROM calls_feb UNION ALL SELECT account_id FROM calls_mar
    ) WHERE account_id IS NOT NULL GROUP BY account_id
), ids AS (
    SELECT account_id FROM cli UNION SELECT account_id FROM car UNION SELECT account_id FROM calls
)
SELECT ids.account_id, coalesce(client_rows, 0) AS client_rows, coalesce(carrier_rows, 0) AS carrier_rows,
       coalesce(client_conflict, false) AS client_conflict, coalesce(carrier_conflict, false) AS carrier_conflict,
       coalesce(zero_price, false) AS zero_price,
       coalesce(client_null, false) OR coalesce(carrier_null, false) AS null_price,
       coalesce(unruled_vendor, false) AS unruled_vendor, coalesce(calls, 0) AS calls
FROM ids LEFT JOIN cli USING (account_id) LEFT JOIN car USING (account_id) LEFT JOIN calls USING (account_id)
WHERE ids.account_id IS NOT NULL
