-- views: card_ledger_numbered, dated_ledger_numbered
WITH b AS (
    SELECT c.customer, strftime(c.call_start AT TIME ZONE 'UTC', '%Y-%m') AS call_month, coalesce(c.revenue, 0) AS billed,
           d.revenue, coalesce(d.revenue, c.revenue, 0) AS due
    FROM card_ledger_numbered c JOIN dated_ledger_numbered d USING (call_no)
)
SELECT customer, call_month, count(*) AS calls, count(*) FILTER (revenue IS NULL) AS unpriced_calls,
       count(*) FILTER (billed <> due) AS changed_calls, CAST(round(sum(billed), 2) AS DECIMAL(38,2)) AS billed,
       CAST(round(sum(due), 2) AS DECIMAL(38,2)) AS due, CAST(round(sum(due), 2) - round(sum(billed), 2) AS DECIMAL(38,2)) AS adjustment
FROM b GROUP BY customer, call_month
