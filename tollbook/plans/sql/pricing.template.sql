WITH ruled AS (
    SELECT j.*, r.vendor AS rule_vendor, r.minimum_seconds AS m, r.step_seconds AS st, r.direction AS dir,
           CASE WHEN j.client_rows IS NULL THEN 'no_client_rate'
                WHEN j.carrier_rows IS NULL THEN 'no_carrier_rate'
                WHEN j.client_rows > 1 OR j.carrier_rows > 1 THEN 'ambiguous_rate'
                WHEN r.vendor IS NULL THEN 'unknown_vendor'
                WHEN j.duration_seconds IS NULL THEN 'no_duration'
                ELSE 'ok' END AS status
    FROM {terms} j LEFT JOIN vendor_rules r ON r.vendor = j.vendor
), timed AS (
    SELECT *,
        (duration_seconds + ((-duration_seconds) % 60 + 60) % 60) // 60 AS client_minutes,
        CASE WHEN m IS NULL THEN
                 CASE dir WHEN 'truncate' THEN duration_seconds - duration_seconds % st
                          WHEN 'up' THEN duration_seconds + ((-duration_seconds) % st + st) % st END
             WHEN duration_seconds <= m THEN m
             ELSE m + CASE dir WHEN 'truncate' THEN (duration_seconds - m) - (duration_seconds - m) % st
                               WHEN 'up' THEN (duration_seconds - m) + ((m - duration_seconds) % st + st) % st END
        END AS billed_seconds
    FROM ruled
)
SELECT *,
       CASE WHEN status = 'ok' THEN CAST(client_minutes * CASE WHEN called_from = 'Mobile' THEN cli_mobile ELSE cli_landline END AS DECIMAL(38,6)) END AS revenue,
       CASE WHEN status = 'ok' THEN CAST(billed_seconds * CASE WHEN called_from = 'Mobile' THEN car_mobile ELSE car_landline END AS DECIMAL(38,6)) END AS cost
FROM timed
