-- views: ledger
WITH g AS (
    SELECT CASE WHEN grouping(country) = 1 THEN '*ALL*' ELSE country END AS country,
           round(sum(revenue) FILTER (WHERE period = 'Jan'), 2) AS b_jan, round(sum(cost) FILTER (WHERE period = 'Jan'), 2) AS c_jan,
           round(sum(revenue) FILTER (WHERE period = 'Feb'), 2) AS b_feb, round(sum(cost) FILTER (WHERE period = 'Feb'), 2) AS c_feb,
           round(sum(revenue) FILTER (WHERE period = 'March'), 2) AS b_march, round(sum(cost) FILTER (WHERE period = 'March'), 2) AS c_march,
           round(sum(revenue) FILTER (WHERE true), 2) AS b_total, round(sum(cost) FILTER (WHERE true), 2) AS c_total
    FROM ledger WHERE status = 'ok' GROUP BY ROLLUP (country)
)
SELECT country, CAST(b_jan AS DECIMAL(38,2)) AS jan_billing, CAST(b_feb AS DECIMAL(38,2)) AS feb_billing, CAST(b_march AS DECIMAL(38,2)) AS march_billing, CAST(b_total AS DECIMAL(38,2)) AS total_billing,
       CASE WHEN CAST(b_jan * 100 AS HUGEINT) <> 0 THEN CAST(sign(CAST((b_jan - c_jan) * 100 AS HUGEINT)) * sign(CAST(b_jan * 100 AS HUGEINT)) * ((20000 * abs(CAST((b_jan - c_jan) * 100 AS HUGEINT)) + abs(CAST(b_jan * 100 AS HUGEINT))) // (2 * abs(CAST(b_jan * 100 AS HUGEINT)))) / 100 AS DECIMAL(38,2)) END AS jan_margin,
       CASE WHEN CAST(b_feb * 100 AS HUGEINT) <> 0 THEN CAST(sign(CAST((b_feb - c_feb) * 100 AS HUGEINT)) * sign(CAST(b_feb * 100 AS HUGEINT)) * ((20000 * abs(CAST((b_feb - c_feb) * 100 AS HUGEINT)) + abs(CAST(b_feb * 100 AS HUGEINT))) // (2 * abs(CAST(b_feb * 100 AS HUGEINT)))) / 100 AS DECIMAL(38,2)) END AS feb_margin,
       CASE WHEN CAST(b_march * 100 AS HUGEINT) <> 0 THEN CAST(sign(CAST((b_march - c_march) * 100 AS HUGEINT)) * sign(CAST(b_march * 100 AS HUGEINT)) * ((20000 * abs(CAST((b_march - c_march) * 100 AS HUGEINT)) + abs(CAST(b_march * 100 AS HUGEINT))) // (2 * abs(CAST(b_march * 100 AS HUGEINT)))) / 100 AS DECIMAL(38,2)) END AS march_margin,
       CASE WHEN CAST(b_total * 100 AS HUGEINT) <> 0 THEN CAST(sign(CAST((b_total - c_total) * 100 AS HUGEINT)) * sign(CAST(b_total * 100 AS HUGEINT)) * ((20000 * abs(CAST((b_total - c_total) * 100 AS HUGEINT)) + abs(CAST(b_total * 100 AS HUGEINT))) // (2 * abs(CAST(b_total * 100 AS HUGEINT)))) / 100 AS DECIMAL(38,2)) END AS total_margin
FROM g
