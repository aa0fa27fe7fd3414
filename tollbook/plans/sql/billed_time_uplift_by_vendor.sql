-- views: ledger
SELECT vendor, count(*) AS calls, CAST(sum(duration_seconds) AS BIGINT) AS actual_seconds,
       CAST(sum(billed_seconds) AS BIGINT) AS billed_seconds, CAST(60 * sum(client_minutes) AS BIGINT) AS client_seconds,
       CASE WHEN sum(duration_seconds) <> 0 THEN sum(billed_seconds) / sum(duration_seconds) - 1 END AS carrier_uplift,
       CASE WHEN sum(duration_seconds) <> 0 THEN 60 * sum(client_minutes) / sum(duration_seconds) - 1 END AS client_uplift
FROM ledger WHERE status = 'ok' GROUP BY vendor
