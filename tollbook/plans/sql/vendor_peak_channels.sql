-- views: carried
WITH c AS (
    SELECT vendor, call_start AS s, call_start + duration_seconds * INTERVAL 1 SECOND AS e, CAST(call_start AT TIME ZONE 'UTC' AS DATE) AS day
    FROM carried WHERE duration_seconds > 0
), busy AS (
    SELECT a.vendor, a.day, a.s, (SELECT count(*) FROM c b WHERE b.vendor = a.vendor AND b.s <= a.s AND b.e > a.s) AS n FROM c a
)
SELECT vendor, day, count(*) AS calls, max(n) AS peak_calls, arg_min(s, (-n, s)) AS peak_start FROM busy GROUP BY vendor, day
