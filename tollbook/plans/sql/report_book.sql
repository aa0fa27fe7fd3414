-- views: billing_by_client, margin_by_country, cost_by_vendor, margin_by_vendor, margin_by_number_type, margin_by_country_vendor_client
WITH lines AS (
    SELECT 'billing_by_client' AS report, customer AS key_1, NULL AS key_2, NULL AS key_3, total_billing, NULL AS total_cost, NULL AS gross_margin_percentage FROM billing_by_client
    UNION ALL SELECT 'margin_by_country', country, NULL, NULL, total_billing, total_cost, gross_margin_percentage FROM margin_by_country
    UNION ALL SELECT 'cost_by_vendor', vendor, NULL, NULL, NULL, total_cost, NULL FROM cost_by_vendor
    UNION ALL SELECT 'margin_by_vendor', vendor, NULL, NULL, total_billing, total_cost, gross_margin_percentage FROM margin_by_vendor
    UNION ALL SELECT 'margin_by_number_type', number_type, NULL, NULL, total_billing, total_cost, gross_margin_percentage FROM margin_by_number_type
    UNION ALL SELECT 'margin_by_country_vendor_client', country, vendor, customer, total_billing, total_cost, gross_margin_percentage FROM margin_by_country_vendor_client
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY key_1 NULLS FIRST, key_2 NULLS FIRST, key_3 NULLS FIRST) AS line_no,
       key_1, key_2, key_3, total_billing, total_cost, gross_margin_percentage
FROM lines
