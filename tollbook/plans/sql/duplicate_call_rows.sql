WITH raw AS (
    SELECT 'Jan' AS period, * FROM calls_jan UNION ALL SELECT 'Feb', * FROM calls_feb UNION ALL SELECT 'March', * FROM calls_mar
), sets AS (
    SELECT period, count(*) AS copies FROM raw
    GROUP BY period, customer, account_id, duration_seconds, called_from, call_start HAVING count(*) >= 2
)
SELECT period, copies, count(*) AS sets, count(*) * (copies - 1) AS extra_rows FROM sets GROUP BY period, copies
