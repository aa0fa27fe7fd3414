-- views: dated_ledger
WITH p AS (
    SELECT account_id, client_from, max(cli_mobile) AS mobile_rate, max(cli_landline) AS landline_rate,
           sum(client_minutes) / count(DISTINCT CAST(call_start AT TIME ZONE 'UTC' AS DATE)) AS minutes_per_day,
           CAST(sum(revenue) * 1000000 AS HUGEINT) AS r, CAST((sum(revenue) - sum(cost)) * 1000000 AS HUGEINT) AS g
    FROM dated_ledger WHERE status = 'ok' GROUP BY account_id, client_from
), m AS (
    SELECT *, CASE WHEN r <> 0 THEN CAST(sign(g) * sign(r) * ((20000 * abs(g) + abs(r)) // (2 * abs(r))) / 100 AS DECIMAL(38,2)) END AS margin,
           row_number() OVER (PARTITION BY account_id ORDER BY client_from) AS n
    FROM p
)
SELECT a.account_id, a.client_from AS changed_on, b.mobile_rate AS mobile_rate_before, a.mobile_rate AS mobile_rate_after,
       b.landline_rate AS landline_rate_before, a.landline_rate AS landline_rate_after,
       b.minutes_per_day AS minutes_per_day_before, a.minutes_per_day AS minutes_per_day_after,
       b.margin AS margin_before, a.margin AS margin_after
FROM m a JOIN m b ON b.account_id = a.account_id AND b.n = a.n - 1
