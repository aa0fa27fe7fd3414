-- views: dated_ledger_numbered, first_day_ledger_numbered
WITH c AS (
    SELECT d.customer, date_trunc('month', CAST(d.call_start AT TIME ZONE 'UTC' AS DATE)) AS month,
           coalesce(d.revenue, 0) AS r, coalesce(d.cost, 0) AS k,
           CASE WHEN d.revenue IS NULL THEN 0 ELSE coalesce(f.revenue, d.revenue) END AS br,
           CASE WHEN d.cost IS NULL THEN 0 ELSE coalesce(f.cost, d.cost) END AS bk
    FROM dated_ledger_numbered d JOIN first_day_ledger_numbered f USING (call_no) WHERE d.status = 'ok'
), s AS (
    SELECT customer, month, sum(br - bk) AS traffic, sum(r - br) AS price, sum(bk - k) AS carrier FROM c GROUP BY customer, month
), e AS (
    SELECT customer, m.month, coalesce(sum(traffic) FILTER (s.month = m.month), 0) - coalesce(sum(traffic) FILTER (s.month < m.month), 0) AS traffic,
           coalesce(sum(price) FILTER (s.month = m.month), 0) - coalesce(sum(price) FILTER (s.month < m.month), 0) AS price,
           coalesce(sum(carrier) FILTER (s.month = m.month), 0) - coalesce(sum(carrier) FILTER (s.month < m.month), 0) AS carrier
    FROM s JOIN (VALUES (DATE '2026-02-01'), (DATE '2026-03-01')) AS m (month) ON s.month IN (m.month, m.month - INTERVAL 1 MONTH)
    GROUP BY customer, m.month
)
SELECT customer, strftime(month, '%Y-%m') AS call_month, CAST(round(traffic, 2) AS DECIMAL(38,2)) AS traffic_effect,
       CAST(round(price, 2) AS DECIMAL(38,2)) AS price_effect, CAST(round(carrier, 2) AS DECIMAL(38,2)) AS carrier_effect,
       CAST(round(traffic, 2) + round(price, 2) + round(carrier, 2) AS DECIMAL(38,2)) AS profit_change
FROM e
