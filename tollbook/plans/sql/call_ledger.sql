-- views: ledger
SELECT period, customer, account_id, duration_seconds, called_from, call_start,
       country, vendor, carrier_country, number_type, client_minutes, billed_seconds, revenue, cost, status
FROM ledger
