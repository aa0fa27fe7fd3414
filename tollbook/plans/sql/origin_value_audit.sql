-- views: staged
SELECT called_from, count(*) AS calls, CAST(sum(duration_seconds) AS BIGINT) AS seconds,
       CASE WHEN called_from = 'Mobile' THEN 'mobile' ELSE 'landline' END AS rate_used,
       coalesce(lower(trim(called_from)) = 'mobile', false) AS looks_mobile
FROM staged GROUP BY called_from
