-- views: staged
WITH n AS (
    SELECT customer, count(*) AS calls, lower(nfc_normalize(trim(customer))) AS folded FROM staged GROUP BY customer
)
SELECT folded, list_sort(list(customer)) AS variants, CAST(count(*) AS INTEGER) AS variant_count, sum(calls) AS calls
FROM n GROUP BY folded HAVING count(*) >= 2
