-- views: ledger
WITH s AS (
    SELECT 
           coalesce(sum(revenue) FILTER (WHERE called_from = 'Mobile'), 0) AS rm,
           coalesce(sum(revenue) FILTER (WHERE called_from IS NULL OR called_from <> 'Mobile'), 0) AS rl,
           coalesce(sum(cost), 0) AS c
    FROM ledger WHERE status = 'ok' 
), scopes AS (
    SELECT  'both' AS scope, rm + rl AS rs, rm + rl AS r, c FROM s
    UNION ALL SELECT  'mobile', rm, rm + rl, c FROM s
    UNION ALL SELECT  'landline', rl, rm + rl, c FROM s
), n AS (
    SELECT *, CAST((c - 0.25 * r) * 10000 * 1000000000000 AS HUGEINT) AS num,
              CAST(0.25 * rs * 1000000000000 AS HUGEINT) AS den
    FROM scopes
)
SELECT  scope,
       CAST(CASE WHEN r - c >= 0.75 * r THEN 0
                 WHEN rs > 0 THEN (num + den - 1) // den END AS BIGINT) AS increase_bp
FROM n
