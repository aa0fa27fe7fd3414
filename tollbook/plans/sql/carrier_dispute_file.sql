-- views: carrier_invoice_check, carried
WITH variants AS (
    SELECT m.minimum_seconds AS vm, s.step_seconds AS vs, d.direction AS vd
    FROM (SELECT DISTINCT minimum_seconds FROM vendor_rules) m
    CROSS JOIN (SELECT DISTINCT step_seconds FROM vendor_rules) s
    CROSS JOIN (SELECT DISTINCT direction FROM vendor_rules) d
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vendor, call_month, invoiced_seconds, invoiced_amount ORDER BY invoice_id) > 1 AS repeated
    FROM carrier_invoices
), sent AS (
    SELECT vendor, call_month, coalesce(sum(invoiced_amount) FILTER (repeated), 0) AS repeated_amount,
           coalesce(sum(invoiced_seconds) FILTER (NOT repeated), 0) AS seconds,
           bool_or(invoiced_seconds IS NULL AND coalesce(invoiced_amount, 0) >= 0 AND NOT repeated) AS unmetered
    FROM numbered GROUP BY vendor, call_month
), tried AS (
    SELECT k.vendor, k.call_month, vm, vs, vd, k.overbilled_amount, sent.repeated_amount, k.carried_cost,
           sent.seconds, sent.unmetered, k.carried_seconds,
           r.minimum_seconds IS NOT DISTINCT FROM vm AND r.step_seconds = vs AND r.direction = vd AS own,
           coalesce(sum(x.n), 0) AS billed, CAST(round(coalesce(sum(x.n * x.rate), 0), 2) AS DECIMAL(38,2)) AS cost
    FROM carrier_invoice_check k JOIN vendor_rules r ON r.vendor = k.vendor
    JOIN sent ON sent.vendor = k.vendor AND sent.call_month IS NOT DISTINCT FROM k.call_month
    CROSS JOIN variants
    LEFT JOIN LATERAL (
        SELECT c.rate, CAST(CASE WHEN c.d <= vm THEN vm
                                 WHEN vd = 'truncate' THEN coalesce(vm, 0) + trunc((c.d - coalesce(vm, 0)) / vs) * vs
                                 ELSE coalesce(vm, 0) + ceil((c.d - coalesce(vm, 0)) / vs) * vs END AS BIGINT) AS n
        FROM carried c WHERE c.vendor = k.vendor AND c.call_month = k.call_month
    ) x ON true
    WHERE k.overbilled_amount > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vendor, call_month ORDER BY abs(billed - seconds), NOT own, vm NULLS FIRST, vs, vd) AS place
    FROM tried WHERE own OR (NOT unmetered AND billed >= carried_seconds)
)
SELECT vendor, call_month, overbilled_amount, CAST(repeated_amount AS DECIMAL(38,2)) AS repeated_amount,
       vm AS minimum_seconds, vs AS step_seconds, vd AS direction, CAST(cost - carried_cost AS DECIMAL(38,2)) AS rule_amount,
       CAST(overbilled_amount - repeated_amount - (cost - carried_cost) AS DECIMAL(38,2)) AS other_amount
FROM ranked WHERE place = 1
