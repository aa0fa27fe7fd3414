-- views: carried
WITH c AS (
    SELECT vendor, call_month, CAST(sum(billed_seconds) AS BIGINT) AS seconds, coalesce(sum(carried_cost), 0) AS cost,
           coalesce(sum(carried_cost) FILTER (in_ledger), 0) AS ledger_cost
    FROM carried GROUP BY ALL
), i AS (
    SELECT vendor, call_month, count(*) AS invoices, coalesce(sum(invoiced_seconds), 0) AS seconds, coalesce(sum(invoiced_amount), 0) AS amount
    FROM carrier_invoices GROUP BY ALL
), sides AS (
    SELECT coalesce(c.vendor, i.vendor) AS vendor, coalesce(c.call_month, i.call_month) AS call_month, coalesce(invoices, 0) AS invoices,
           CAST(coalesce(i.seconds, 0) AS BIGINT) AS invoiced_seconds, coalesce(c.seconds, 0) AS carried_seconds,
           CAST(coalesce(i.amount, 0) AS DECIMAL(38,2)) AS invoiced_amount,
           CAST(round(coalesce(c.ledger_cost, 0), 2) AS DECIMAL(38,2)) AS ledger_cost, CAST(round(coalesce(c.cost, 0), 2) AS DECIMAL(38,2)) AS carried_cost
    FROM c FULL OUTER JOIN i ON c.vendor IS NOT DISTINCT FROM i.vendor AND c.call_month IS NOT DISTINCT FROM i.call_month
)
SELECT vendor, call_month, invoices, invoiced_seconds, carried_seconds, invoiced_seconds - carried_seconds AS overbilled_seconds,
       invoiced_amount, ledger_cost, carried_cost, invoiced_amount - carried_cost AS overbilled_amount
FROM sides
