-- views: staged, ledger
WITH rules AS (
    SELECT m.minimum_seconds AS m, s.step_seconds AS st, d.direction AS dir
    FROM (SELECT DISTINCT minimum_seconds FROM vendor_rules) m
    CROSS JOIN (SELECT DISTINCT step_seconds FROM vendor_rules) s
    CROSS JOIN (SELECT DISTINCT direction FROM vendor_rules) d
), calls AS (
    SELECT l.vendor, greatest(l.duration_seconds - coalesce(r.m, l.duration_seconds), 0) AS beyond,
           l.duration_seconds AS d, r.*,
           CASE WHEN l.called_from = 'Mobile' THEN c.mobile_rate ELSE c.landline_rate END AS rate
    FROM ledger l JOIN carrier_rates c USING (account_id) CROSS JOIN rules r
    WHERE l.status = 'ok'
), billed AS (
    SELECT *, coalesce(m, 0) + CASE dir WHEN 'truncate' THEN x - x % st ELSE x + ((-x) % st + st) % st END AS seconds
    FROM (SELECT *, CASE WHEN m IS NULL THEN d ELSE beyond END AS x FROM calls)
), sums AS (
    SELECT b.vendor, b.m, b.st, b.dir,
           b.m IS NOT DISTINCT FROM v.minimum_seconds AND b.st = v.step_seconds AND b.dir = v.direction AS is_current,
           sum(seconds) AS billed_seconds, round(coalesce(sum(seconds * rate), 0), 2) AS total_cost
    FROM billed b JOIN vendor_rules v ON v.vendor = b.vendor
    GROUP BY ALL
)
SELECT vendor, m AS minimum_seconds, st AS step_seconds, dir AS direction, is_current,
       CAST(billed_seconds AS BIGINT) AS billed_seconds, CAST(total_cost AS DECIMAL(38,2)) AS total_cost,
       CAST(total_cost - max(total_cost) FILTER (is_current) OVER (PARTITION BY vendor) AS DECIMAL(38,2)) AS cost_change
FROM sums
