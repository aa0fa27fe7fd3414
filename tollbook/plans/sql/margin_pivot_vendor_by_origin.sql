-- views: ledger
WITH g AS (
    SELECT vendor,
           round(sum(revenue) FILTER (WHERE called_from = 'Mobile'), 2) AS mb, round(sum(cost) FILTER (WHERE called_from = 'Mobile'), 2) AS mc,
           round(sum(revenue) FILTER (WHERE called_from IS NULL OR called_from <> 'Mobile'), 2) AS lb,
           round(sum(cost) FILTER (WHERE called_from IS NULL OR called_from <> 'Mobile'), 2) AS lc,
           round(sum(revenue), 2) AS tb, round(sum(cost), 2) AS tc
    FROM ledger WHERE status = 'ok' GROUP BY ROLLUP (vendor)
), x AS (
    SELECT vendor,
           CAST(mb * 100 AS HUGEINT) AS mbc, CAST((mb - mc) * 100 AS HUGEINT) AS mnc,
           CAST(lb * 100 AS HUGEINT) AS lbc, CAST((lb - lc) * 100 AS HUGEINT) AS lnc,
           CAST(tb * 100 AS HUGEINT) AS tbc, CAST((tb - tc) * 100 AS HUGEINT) AS tnc
    FROM g
)
SELECT vendor,
       CASE WHEN mbc <> 0 THEN CAST(sign(mnc) * sign(mbc) * ((20000 * abs(mnc) + abs(mbc)) // (2 * abs(mbc))) / 100 AS DECIMAL(38,2)) END AS mobile_margin,
       CASE WHEN lbc <> 0 THEN CAST(sign(lnc) * sign(lbc) * ((20000 * abs(lnc) + abs(lbc)) // (2 * abs(lbc))) / 100 AS DECIMAL(38,2)) END AS landline_margin,
       CASE WHEN tbc <> 0 THEN CAST(sign(tnc) * sign(tbc) * ((20000 * abs(tnc) + abs(tbc)) // (2 * abs(tbc))) / 100 AS DECIMAL(38,2)) END AS total_margin
FROM x
