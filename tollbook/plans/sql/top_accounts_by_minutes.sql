-- views: ledger
WITH t AS (
    SELECT account_id, sum(client_minutes) AS billed_minutes, count(*) AS calls, sum(revenue) AS revenue
    FROM ledger WHERE status = 'ok' GROUP BY account_id
), r AS (
    SELECT *, row_number() OVER (ORDER BY billed_minutes DESC, account_id ASC) AS rank,
           billed_minutes / sum(billed_minutes) OVER () AS minute_share
    FROM t
)
SELECT account_id, CAST(billed_minutes AS BIGINT) AS billed_minutes, calls, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_billing,
       minute_share, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 100
