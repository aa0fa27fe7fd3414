WITH raw AS (
    SELECT 'Jan' AS period, DATE '2026-01-01' AS month_start, * FROM calls_jan
    UNION ALL SELECT 'Feb', DATE '2026-02-01', * FROM calls_feb
    UNION ALL SELECT 'March', DATE '2026-03-01', * FROM calls_mar
), r AS (
    SELECT period, customer, account_id, duration_seconds, called_from, call_start,
           list_filter([
               CASE WHEN customer IS NULL THEN 'null_customer' END,
               CASE WHEN regexp_full_match(customer, '\s*') THEN 'blank_customer' END,
               CASE WHEN account_id IS NULL THEN 'null_account' END,
               CASE WHEN duration_seconds IS NULL THEN 'null_duration' END,
               CASE WHEN duration_seconds < 0 THEN 'negative_duration' END,
               CASE WHEN called_from IS NULL THEN 'null_origin' END,
               CASE WHEN called_from NOT IN ('Mobile', 'Landline', 'Payphone') THEN 'unknown_origin' END,
               CASE WHEN call_start < CAST(month_start AS TIMESTAMPTZ) THEN 'late' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM raw
)
SELECT * FROM r WHERE len(reasons) > 0
