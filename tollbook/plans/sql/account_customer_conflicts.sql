-- views: staged
WITH n AS (
    SELECT account_id, lower(nfc_normalize(trim(customer))) AS folded, count(*) AS calls
    FROM staged WHERE account_id IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY calls DESC, folded) AS rn,
           sum(calls) OVER (PARTITION BY account_id) AS all_calls,
           count(*) OVER (PARTITION BY account_id) AS names_n
    FROM n
)
SELECT account_id, (SELECT list_sort(list(folded)) FROM n n2 WHERE n2.account_id = r.account_id) AS names,
       folded AS main_name, calls / all_calls AS main_share
FROM r WHERE rn = 1 AND names_n >= 2
