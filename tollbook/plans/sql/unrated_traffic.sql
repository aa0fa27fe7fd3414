-- views: ledger
SELECT period, status, count(*) AS calls, CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS seconds,
       count(DISTINCT account_id) AS accounts
FROM ledger GROUP BY period, status
