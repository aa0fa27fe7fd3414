-- views: ledger
WITH ok AS (SELECT * FROM ledger WHERE status = 'ok'),
cur AS (
    SELECT account_id, max(vendor) AS vendor, max(carrier_country) AS carrier_country,
           max(number_type) AS number_type, sum(cost) AS current_cost
    FROM ok GROUP BY account_id
), rows AS (
    SELECT * FROM carrier_rates
    WHERE vendor IN (SELECT vendor FROM vendor_rules)
      AND country IS NOT NULL AND number_type IS NOT NULL AND mobile_rate IS NOT NULL AND landline_rate IS NOT NULL
), offers AS (
    SELECT country, number_type, vendor, mobile_rate, landline_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY country, number_type, vendor
                                     ORDER BY mobile_rate + landline_rate, mobile_rate) AS rn
        FROM rows) WHERE rn = 1
), repriced AS (
    SELECT ok.account_id, o.vendor AS offer_vendor,
           sum(CASE WHEN r.minimum_seconds IS NULL THEN
                        CASE r.direction WHEN 'truncate' THEN ok.duration_seconds - ok.duration_seconds % r.step_seconds
                             ELSE ok.duration_seconds + ((-ok.duration_seconds) % r.step_seconds + r.step_seconds) % r.step_seconds END
                    WHEN ok.duration_seconds <= r.minimum_seconds THEN r.minimum_seconds
                    ELSE r.minimum_seconds + CASE r.direction
                        WHEN 'truncate' THEN (ok.duration_seconds - r.minimum_seconds) - (ok.duration_seconds - r.minimum_seconds) % r.step_seconds
                        ELSE (ok.duration_seconds - r.minimum_seconds)
                             + ((r.minimum_seconds - ok.duration_seconds) % r.step_seconds + r.step_seconds) % r.step_seconds END
               END * CASE WHEN ok.called_from = 'Mobile' THEN o.mobile_rate ELSE o.landline_rate END) AS offer_cost
    FROM ok JOIN cur ON cur.account_id = ok.account_id
    JOIN offers o ON o.country = cur.carrier_country AND o.number_type = cur.number_type
    JOIN vendor_rules r ON r.vendor = o.vendor
    GROUP BY ok.account_id, o.vendor
), best AS (
    SELECT account_id, offer_vendor, offer_cost FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY offer_cost, offer_vendor) AS rn FROM repriced
    ) WHERE rn = 1
)
SELECT cur.account_id, cur.vendor, CAST(cur.current_cost AS DECIMAL(38,6)) AS current_cost,
       CASE WHEN best.offer_cost < cur.current_cost THEN best.offer_vendor ELSE cur.vendor END AS best_vendor,
       CAST(CASE WHEN best.offer_cost < cur.current_cost THEN best.offer_cost ELSE cur.current_cost END AS DECIMAL(38,6)) AS best_cost,
       CAST(cur.current_cost - CASE WHEN best.offer_cost < cur.current_cost THEN best.offer_cost ELSE cur.current_cost END AS DECIMAL(38,6)) AS saving
FROM cur LEFT JOIN best ON best.account_id = cur.account_id
