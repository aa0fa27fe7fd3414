-- views: ledger
SELECT period, customer, account_id, duration_seconds, called_from, call_start, status, revenue, cost FROM ledger
