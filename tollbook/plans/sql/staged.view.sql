SELECT 'Jan' AS period, customer, account_id, duration_seconds, called_from, call_start FROM calls_jan WHERE customer IS NOT NULL
UNION ALL
SELECT 'Feb', customer, account_id, duration_seconds, called_from, call_start FROM calls_feb WHERE customer IS NOT NULL
UNION ALL
SELECT 'March', customer, account_id, duration_seconds, called_from, call_start FROM calls_mar WHERE customer IS NOT NULL
