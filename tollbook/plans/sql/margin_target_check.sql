-- views: ledger
WITH s AS (
    SELECT 
           coalesce(sum(revenue) FILTER (WHERE called_from = 'Mobile'), 0) AS rm,
           coalesce(sum(revenue) FILTER (WHERE called_from IS NULL OR called_from <> 'Mobile'), 0) AS rl,
           coalesce(sum(cost) FILTER (WHERE called_from = 'Mobile'), 0) AS cm,
           coalesce(sum(cost) FILTER (WHERE called_from IS NULL OR called_from <> 'Mobile'), 0) AS cl
    FROM ledger WHERE status = 'ok' 
), t AS (
    SELECT sc.scenario, 
           round(rm * (1 + sc.client_mobile) + rl * (1 + sc.client_landline), 2) AS total_billing,
           round(cm * (1 + sc.carrier_mobile) + cl * (1 + sc.carrier_landline), 2) AS total_cost,
           round(rm + rl, 2) AS base_billing, round(cm + cl, 2) AS base_cost
    FROM s CROSS JOIN rate_scenarios sc
), x AS (
    SELECT *, CAST(total_billing * 100 AS HUGEINT) AS bc, CAST((total_billing - total_cost) * 100 AS HUGEINT) AS nc,
           CAST(base_billing * 100 AS HUGEINT) AS bb, CAST((base_billing - base_cost) * 100 AS HUGEINT) AS nb
    FROM t
), m AS (
    SELECT *, CASE WHEN bc <> 0 THEN CAST(sign(nc) * sign(bc) * ((20000 * abs(nc) + abs(bc)) // (2 * abs(bc))) / 100 AS DECIMAL(38,2)) END AS gross_margin_percentage,
           CASE WHEN bb <> 0 THEN CAST(sign(nb) * sign(bb) * ((20000 * abs(nb) + abs(bb)) // (2 * abs(bb))) / 100 AS DECIMAL(38,2)) END AS base_margin
    FROM x
)
SELECT scenario, CAST(total_billing AS DECIMAL(38,2)) AS total_billing, CAST(total_cost AS DECIMAL(38,2)) AS total_cost,
       gross_margin_percentage, CAST(gross_margin_percentage - 75.00 AS DECIMAL(38,2)) AS gap,
       gross_margin_percentage - 75.00 >= 0 AS meets_target
FROM m
