-- views: ledger, staged
WITH r AS (
    SELECT s.customer,
           round(sum(((s.duration_seconds + ((-s.duration_seconds) % 60 + 60) % 60) // 60)
                     * CASE WHEN s.called_from = 'Mobile' THEN c.mobile_rate ELSE c.landline_rate END), 2) AS report_billing
    FROM staged s JOIN client_rates c ON c.account_id = s.account_id GROUP BY s.customer
), b AS (
    SELECT s.customer, round(sum(((s.duration_seconds + ((-s.duration_seconds) % 60 + 60) % 60) // 60)
                     * CASE WHEN s.called_from = 'Mobile' THEN c.mobile_rate ELSE c.landline_rate END), 2) AS total_billing
    FROM staged s JOIN client_rates c ON c.account_id = s.account_id GROUP BY s.customer, s.account_id, c.country
), cg AS (
    SELECT s.customer FROM staged s JOIN carrier_rates car ON car.account_id = s.account_id
    GROUP BY s.customer, s.account_id, s.duration_seconds, s.called_from, car.vendor, car.country, car.landline_rate, car.mobile_rate
), bs AS (SELECT customer, count(*) AS n, sum(total_billing) AS s FROM b GROUP BY customer),
cs AS (SELECT customer, count(*) AS n FROM cg GROUP BY customer),
f AS (
    SELECT coalesce(bs.customer, cs.customer) AS customer,
           CASE WHEN bs.n IS NULL OR cs.n IS NULL THEN 0 ELSE bs.s * cs.n END AS fanout_billing
    FROM bs FULL OUTER JOIN cs ON bs.customer = cs.customer
), l AS (SELECT customer, round(sum(revenue), 2) AS ledger_billing FROM ledger WHERE status = 'ok' GROUP BY customer),
k AS (SELECT customer FROM r UNION SELECT customer FROM l)
SELECT k.customer, CAST(r.report_billing AS DECIMAL(38,2)) AS report_billing, CAST(round(f.fanout_billing, 2) AS DECIMAL(38,2)) AS fanout_billing,
       CAST(l.ledger_billing AS DECIMAL(38,2)) AS ledger_billing, CAST(r.report_billing - l.ledger_billing AS DECIMAL(38,2)) AS gap
FROM k LEFT JOIN r ON r.customer = k.customer LEFT JOIN f ON f.customer = k.customer LEFT JOIN l ON l.customer = k.customer
