"""Declared schemas of the inputs; files are always read with these."""

from pyspark.sql import types as T

MONEY_RATE = T.DecimalType(12, 6)
RATE_CHANGE = T.DecimalType(7, 4)

MONTHLY_CALLS = T.StructType(
    [
        T.StructField("customer", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("duration_seconds", T.LongType()),
        T.StructField("called_from", T.StringType()),
        T.StructField("call_start", T.TimestampType()),
    ]
)

CLIENT_RATES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("mobile_rate", MONEY_RATE),
        T.StructField("landline_rate", MONEY_RATE),
    ]
)

CARRIER_RATES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("number_type", T.StringType()),
        T.StructField("mobile_rate", MONEY_RATE),
        T.StructField("landline_rate", MONEY_RATE),
    ]
)

# The prices behind each card, with the first UTC day each one applies.
_EFFECTIVE_FROM = T.StructField("effective_from", T.DateType())
CLIENT_RATE_HISTORY = T.StructType([*CLIENT_RATES.fields, _EFFECTIVE_FROM])
CARRIER_RATE_HISTORY = T.StructType([*CARRIER_RATES.fields, _EFFECTIVE_FROM])

CARRIER_INVOICES = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("call_month", T.StringType()),
        T.StructField("invoiced_seconds", T.LongType()),
        T.StructField("invoiced_amount", T.DecimalType(18, 2)),
    ]
)

VENDOR_RULES = T.StructType(
    [
        T.StructField("vendor", T.StringType()),
        T.StructField("minimum_seconds", T.LongType()),
        T.StructField("step_seconds", T.LongType()),
        T.StructField("direction", T.StringType()),
    ]
)

RATE_SCENARIOS = T.StructType(
    [
        T.StructField("scenario", T.StringType()),
        T.StructField("client_mobile", RATE_CHANGE),
        T.StructField("client_landline", RATE_CHANGE),
        T.StructField("carrier_mobile", RATE_CHANGE),
        T.StructField("carrier_landline", RATE_CHANGE),
    ]
)

# The staged call table: the monthly columns plus the billing period.
STAGED_CALLS = T.StructType([T.StructField("period", T.StringType()), *MONTHLY_CALLS.fields])

STAGED_CALL_COLUMNS = [
    "period",
    "customer",
    "account_id",
    "duration_seconds",
    "called_from",
    "call_start",
]
