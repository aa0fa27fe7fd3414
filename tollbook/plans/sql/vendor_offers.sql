WITH rows AS (
    SELECT * FROM carrier_rates
    WHERE vendor IN (SELECT vendor FROM vendor_rules)
      AND country IS NOT NULL AND number_type IS NOT NULL AND mobile_rate IS NOT NULL AND landline_rate IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country, number_type, vendor
                                 ORDER BY mobile_rate + landline_rate, mobile_rate) AS rn,
           count(DISTINCT account_id) OVER (PARTITION BY country, number_type, vendor) AS offering_accounts
    FROM rows
)
SELECT country, number_type, vendor, mobile_rate, landline_rate, offering_accounts FROM ranked WHERE rn = 1
