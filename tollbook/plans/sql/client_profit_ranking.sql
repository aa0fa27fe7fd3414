-- views: ledger
WITH t AS (
    SELECT customer, round(sum(revenue), 2) AS total_billing, round(sum(cost), 2) AS total_cost,
           sum(revenue) - sum(cost) AS profit
    FROM ledger WHERE status = 'ok' GROUP BY customer
), x AS (SELECT *, CAST(total_billing * 100 AS HUGEINT) AS bc, CAST((total_billing - total_cost) * 100 AS HUGEINT) AS nc FROM t),
r AS (
    SELECT *, row_number() OVER ( ORDER BY profit DESC, customer ASC NULLS LAST) AS rank FROM x
)
SELECT customer, CAST(total_billing AS DECIMAL(38,2)) AS total_billing, CAST(total_cost AS DECIMAL(38,2)) AS total_cost,
       CASE WHEN bc <> 0 THEN CAST(sign(nc) * sign(bc) * ((20000 * abs(nc) + abs(bc)) // (2 * abs(bc))) / 100 AS DECIMAL(38,2)) END AS gross_margin_percentage, CAST(round(profit, 2) AS DECIMAL(38,2)) AS gross_profit, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 20
