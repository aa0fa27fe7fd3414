-- views: ledger
SELECT *, row_number() OVER (ORDER BY period, customer, account_id, duration_seconds, called_from, call_start) AS call_no FROM ledger
