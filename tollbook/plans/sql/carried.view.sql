-- views: raw_terms
WITH priced AS (
    SELECT t.*, d, r.minimum_seconds AS m, r.step_seconds AS st, r.direction AS dir,
           CASE WHEN called_from = 'Mobile' THEN car_mobile ELSE car_landline END AS rate
    FROM (SELECT *, duration_seconds AS d FROM raw_terms) t JOIN vendor_rules r ON r.vendor = t.vendor
    WHERE carrier_rows = 1 AND d IS NOT NULL
), billed AS (
    SELECT *, CASE WHEN d <= m THEN m WHEN dir = 'truncate' THEN coalesce(m, 0) + trunc((d - coalesce(m, 0)) / st) * st
                   ELSE coalesce(m, 0) + ceil((d - coalesce(m, 0)) / st) * st END AS billed_seconds
    FROM priced
)
SELECT *, strftime(call_start AT TIME ZONE 'UTC', '%Y-%m') AS call_month, CAST(billed_seconds AS BIGINT) * rate AS carried_cost,
       client_rows = 1 AND customer IS NOT NULL AS in_ledger
FROM billed
