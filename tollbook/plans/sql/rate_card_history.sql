-- views: dated_ledger
SELECT period, customer, account_id, duration_seconds, called_from, call_start, client_from, carrier_from,
       country, vendor, carrier_country, number_type, client_minutes, billed_seconds, revenue, cost, status
FROM dated_ledger
