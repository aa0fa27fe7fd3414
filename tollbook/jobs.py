"""Jobs: one function per report or analysis, taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the monthly call files (``calls_jan``,
``calls_feb``, ``calls_mar``), ``client_rates``, ``carrier_rates``,
``vendor_rules`` and ``rate_scenarios`` as Parquet; jobs on dated prices and
carrier invoices also read ``client_rate_history``, ``carrier_rate_history`` and
``carrier_invoices``. Each job reads what it needs with declared schemas and
returns a DataFrame; no rows are collected to the driver. Jobs that write tables put them under the session's
``spark.checkpoint.dir`` (see ``tollbook.session.job_dir``) and return the
written table read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.plans import (
    analyses,
    audits,
    carriers,
    estimates,
    loads,
    margins,
    price_changes,
    quarter,
    report_book as book,
    reports,
    statements,
    summaries,
    traffic,
    vendors,
)
from tollbook.plans import ledger as ledger_plan
from tollbook.streaming import jobs as stream_jobs
from tollbook.session import job_dir, work_dir
from tollbook.sources import releases, staging, tables
from tollbook.sources.tables import BillingFolder


class Inputs:
    """Lazily read inputs of one folder, shared by the steps of a job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.folder = BillingFolder(source_dir)

    @property
    def months(self):
        return self.folder.months

    def raw_calls(self) -> DataFrame:
        return tables.read_months(self.spark, self.folder)

    def staged(self) -> DataFrame:
        return staging.staged_calls(self.raw_calls())

    def client_rates(self) -> DataFrame:
        return tables.read_client_rates(self.spark, self.folder)

    def carrier_rates(self) -> DataFrame:
        return tables.read_carrier_rates(self.spark, self.folder)

    def vendor_rules(self) -> DataFrame:
        return tables.read_vendor_rules(self.spark, self.folder)

    def scenarios(self) -> DataFrame:
        return tables.read_rate_scenarios(self.spark, self.folder)

    def invoices(self) -> DataFrame:
        return tables.read_carrier_invoices(self.spark, self.folder)

    def dated_terms(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Both price histories and the vendor rules."""
        return (
            tables.read_client_rate_history(self.spark, self.folder),
            tables.read_carrier_rate_history(self.spark, self.folder),
            self.vendor_rules(),
        )

    def carried(self) -> DataFrame:
        return carriers.carried_calls(self.raw_calls(), self.client_rates(), self.carrier_rates(), self.vendor_rules())

    def ledger(self, staged: DataFrame | None = None) -> DataFrame:
        """The ledger of ``staged`` calls (default: all)."""
        return ledger_plan.call_ledger(
            self.staged() if staged is None else staged, self.client_rates(), self.carrier_rates(), self.vendor_rules()
        )

    def call_groups(self, path: str, staged: DataFrame | None = None) -> DataFrame:
        """The call groups of ``staged`` calls (default: all), written to ``path`` for several reports to read."""
        return self._kept(reports.call_groups(self.staged() if staged is None else staged), path)

    def _kept(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def legacy_reports(self, staged: DataFrame, base: str) -> dict[str, DataFrame]:
        """The six legacy reports of ``staged`` calls or their groups, in print order.

        The subtotals that they share are written once, under ``base``.
        """
        client, carrier = self.client_rates(), self.carrier_rates()
        shared = reports.kept_subtotals(staged, client, carrier, lambda rows, name: self._kept(rows, f"{base}/{name}"))
        return {
            "billing_by_client": reports.billing_by_client(shared.origin_billing, client),
            "margin_by_country": reports.margin_by_country(staged, client, carrier, shared=shared),
            "cost_by_vendor": reports.cost_by_vendor(staged, carrier, shared),
            "margin_by_vendor": reports.margin_by_vendor(staged, client, carrier, shared=shared),
            "margin_by_number_type": reports.margin_by_number_type(staged, client, carrier, shared),
            "margin_by_country_vendor_client": reports.margin_by_country_vendor_client(staged, client, carrier, shared),
        }

    def account_traffic(self) -> DataFrame:
        return ledger_plan.account_traffic(
            self.staged(), self.client_rates(), self.carrier_rates(), self.vendor_rules()
        )


# ------------------------------------------------------------------ staging


def stage_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the monthly files into the staged call table and write it."""
    inputs = Inputs(spark, source_dir)
    path = job_dir(spark, "staged_calls", source_dir)
    staging.write_staged(inputs.raw_calls(), path, [m.period for m in inputs.months])
    return staging.read_staged_table(spark, path)


# ----------------------------------------------------------- legacy reports


def billing_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client billing per customer name, priced on the client card the way the legacy billing report does it."""
    i = Inputs(spark, source_dir)
    return reports.billing_by_client(i.staged(), i.client_rates())


def margin_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing, cost and margin per client country as the legacy report computes them, customer-level overcount included."""
    i = Inputs(spark, source_dir)
    return reports.margin_by_country(i.staged(), i.client_rates(), i.carrier_rates())


def cost_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier cost per vendor, the sum of the legacy report's rounded per-group costs."""
    i = Inputs(spark, source_dir)
    return reports.cost_by_vendor(i.staged(), i.carrier_rates())


def margin_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing, cost and margin per vendor as the legacy report attributes them through the account's carrier rows."""
    i = Inputs(spark, source_dir)
    return reports.margin_by_vendor(i.staged(), i.client_rates(), i.carrier_rates())


def margin_by_number_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing, cost and margin per carrier number type as the legacy report computes them."""
    i = Inputs(spark, source_dir)
    return reports.margin_by_number_type(i.staged(), i.client_rates(), i.carrier_rates())


def margin_by_country_vendor_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing, cost and margin per (client country, vendor, customer) as the legacy three-key report computes them."""
    i = Inputs(spark, source_dir)
    return reports.margin_by_country_vendor_client(i.staged(), i.client_rates(), i.carrier_rates())


def account_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded client billing per customer, account and client country: the subtotal the margin reports build on."""
    i = Inputs(spark, source_dir)
    return reports.account_billing(i.staged(), i.client_rates())


def account_billing_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded client billing per customer, account, client country and raw call origin."""
    i = Inputs(spark, source_dir)
    return reports.account_billing(i.staged(), i.client_rates(), by_origin=True)


def vendor_cost_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy reports' rounded carrier-cost subtotals, one row per cost group."""
    i = Inputs(spark, source_dir)
    return reports.vendor_cost_groups(i.staged(), i.carrier_rates())


def vendor_cost_groups_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy number-type report's cost subtotals: cost groups split by carrier number type."""
    i = Inputs(spark, source_dir)
    return reports.vendor_cost_groups(i.staged(), i.carrier_rates(), by_number_type=True)


def customer_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, how much pairing subtotals on the customer name alone multiplies billing and cost."""
    i = Inputs(spark, source_dir)
    return reports.customer_fanout_audit(i.staged(), i.client_rates(), i.carrier_rates())


def rounding_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor, the carrier cost gained or lost by rounding each small subtotal before summing."""
    i = Inputs(spark, source_dir)
    return reports.rounding_leakage(i.staged(), i.carrier_rates())


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the legacy billing, the legacy fan-out billing and the once-per-call ledger billing, with differences."""
    i = Inputs(spark, source_dir)
    groups = i.call_groups(job_dir(spark, "report_reconciliation", source_dir) + "/call_groups")
    return reports.report_reconciliation(groups, i.client_rates(), i.carrier_rates(), i.vendor_rules())


# ------------------------------------------------------------------ ledger


def call_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price every staged call once and write the ledger partitioned by period."""
    i = Inputs(spark, source_dir)
    path = job_dir(spark, "call_ledger", source_dir)
    ledger = i.ledger()
    ledger_plan.write_ledger(ledger, path, [m.period for m in i.months])
    # With the schema given, an empty quarter (no partitions written) reads back as empty.
    return spark.read.schema(ledger.schema).parquet(path).select(*ledger_plan.LEDGER_COLUMNS)


# ------------------------------------------------------------ dated prices


def rate_card_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged call at the client and carrier rates in force on the UTC day it started."""
    i = Inputs(spark, source_dir)
    return price_changes.dated_ledger(i.staged(), *i.dated_terms())


def rebilling_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and call month, what was billed on the current card against what was due at dated prices."""
    i = Inputs(spark, source_dir)
    return price_changes.rebilling_adjustments(i.staged(), i.client_rates(), i.carrier_rates(), *i.dated_terms())


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every client price change, the account's traffic and margin before and after it."""
    i = Inputs(spark, source_dir)
    return price_changes.price_change_effect(price_changes.priced_at_start(i.staged(), *i.dated_terms()))


def profit_change_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's monthly change of gross profit, split into traffic, client prices and carrier terms."""
    i = Inputs(spark, source_dir)
    return price_changes.profit_change_bridge(i.staged(), *i.dated_terms(), i.months)


def price_response_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing and margin under each rate scenario, with traffic answering to prices as it did in the quarter."""
    i = Inputs(spark, source_dir)
    ledger = price_changes.priced_at_start(i.staged(), *i.dated_terms())
    return price_changes.price_response_forecast(ledger, i.scenarios())


def quarter_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the quarter's priced calls, client invoices, carrier check and margins together; returns control totals.

    Readers get the tables by ``sources.releases.released_table``, with this job's folder as root.
    """
    i = Inputs(spark, source_dir)
    release = releases.new_release(spark, job_dir(spark, "quarter_close", source_dir))
    ledger = price_changes.dated_ledger(i.staged(), *i.dated_terms())
    return quarter.close_quarter(release, ledger, i.invoices(), [m.period for m in i.months])


# ---------------------------------------------------- carriers and clients


def carrier_invoice_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and call month, the carrier's invoices against the calls it carried."""
    i = Inputs(spark, source_dir)
    return carriers.carrier_invoice_check(i.carried(), i.invoices())


def carrier_dispute_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each over-billed carrier month split into invoices sent twice, a coarser rounding rule and other causes."""
    i = Inputs(spark, source_dir)
    return carriers.carrier_dispute_file(i.carried(), i.invoices(), i.vendor_rules())


def vendor_peak_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and UTC day, the most calls in progress at once."""
    return carriers.vendor_peak_channels(Inputs(spark, source_dir).carried())


def client_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every billed call on a numbered line of its customer's monthly statement, with the running balance."""
    i = Inputs(spark, source_dir)
    return statements.client_statements(i.staged(), i.ledger)


# --------------------------------------------------------- ledger analyses


def ledger_margin_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per customer, each call counted once on its own account's cards."""
    return analyses.ledger_margin(Inputs(spark, source_dir).ledger(), ["customer"])


def ledger_margin_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per client country, each call counted once on its own account's cards."""
    return analyses.ledger_margin(Inputs(spark, source_dir).ledger(), ["country"])


def ledger_margin_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per vendor, each call counted once on its own account's cards."""
    return analyses.ledger_margin(Inputs(spark, source_dir).ledger(), ["vendor"])


def ledger_margin_by_number_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per carrier number type, each call counted once on its own account's cards."""
    return analyses.ledger_margin(Inputs(spark, source_dir).ledger(), ["number_type"])


def ledger_margin_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per raw call origin value, each call counted once on its own account's cards."""
    return analyses.ledger_margin(Inputs(spark, source_dir).ledger(), ["called_from"])


def ledger_margin_by_country_vendor_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per (client country, vendor, customer), each call counted once."""
    return analyses.ledger_margin(Inputs(spark, source_dir).ledger(), ["country", "vendor", "customer"])


def ledger_margin_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per account, each call counted once on its own account's cards."""
    return analyses.ledger_margin_by_account(Inputs(spark, source_dir).account_traffic())


def margin_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin for every combination of customer, client country, vendor and number type, with all subtotals."""
    return margins.margin_cube(Inputs(spark, source_dir).ledger(), ["customer", "country", "vendor", "number_type"])


def margin_pivot_vendor_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin cross-tab: a row per vendor plus a total row, a column per origin class plus a total."""
    return analyses.margin_pivot_vendor_by_origin(Inputs(spark, source_dir).ledger())


def margin_pivot_country_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing and margin cross-tab: a row per client country plus a total row, a column per file month plus a total."""
    i = Inputs(spark, source_dir)
    return analyses.margin_pivot_country_by_month(i.ledger(), [m.period for m in i.months])


def rate_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall billing, cost and margin under each rate-change scenario, against current rates."""
    i = Inputs(spark, source_dir)
    return analyses.rate_change_impact(i.ledger(), i.scenarios())


def rate_change_impact_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing, cost and margin under each rate-change scenario per client country."""
    i = Inputs(spark, source_dir)
    return analyses.rate_change_impact(i.ledger(), i.scenarios(), ["country"])


def rate_change_impact_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing, cost and margin under each rate-change scenario per customer."""
    i = Inputs(spark, source_dir)
    return analyses.rate_change_impact(i.ledger(), i.scenarios(), ["customer"])


def margin_target_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each rate-change scenario reaches the gross margin target overall, and by how much."""
    i = Inputs(spark, source_dir)
    return analyses.margin_target_check(analyses.rate_change_impact(i.ledger(), i.scenarios()))


def required_rate_increase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client rate increase in basis points that lifts overall gross margin to the target, per rate scope."""
    return analyses.required_rate_increase(Inputs(spark, source_dir).ledger())


def required_rate_increase_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the client rate increase in basis points that reaches the margin target, per rate scope."""
    return analyses.required_rate_increase(Inputs(spark, source_dir).ledger(), dims=["customer"])


def client_profit_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 customers with the highest gross profit."""
    return analyses.profit_ranking(Inputs(spark, source_dir).ledger(), "customer", top=20)


def vendor_rank_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Within each client country, every vendor ranked by gross profit."""
    return analyses.profit_ranking(Inputs(spark, source_dir).ledger(), "vendor", within=["country"])


def country_profit_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every client country ranked by gross profit."""
    return analyses.profit_ranking(Inputs(spark, source_dir).ledger(), "country")


# ----------------------------------------------------------------- vendors


def vendor_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor's best carrier rate per carrier country and number type."""
    i = Inputs(spark, source_dir)
    return vendors.vendor_offers(i.carrier_rates(), i.vendor_rules())


def cheapest_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reprice each account's billable traffic under every competing vendor offer and name the cheapest."""
    i = Inputs(spark, source_dir)
    return vendors.cheapest_vendor(i.account_traffic(), i.carrier_rates(), i.vendor_rules())


def vendor_reallocation_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which traffic to move from which vendor to which, biggest saving first, until the margin target is met."""
    i = Inputs(spark, source_dir)
    return vendors.vendor_reallocation_plan(i.account_traffic(), i.carrier_rates(), i.vendor_rules())


def vendor_rule_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each vendor's calls would cost under every other rounding rule, to price a renegotiation."""
    i = Inputs(spark, source_dir)
    return vendors.vendor_rule_sensitivity(i.account_traffic(), i.vendor_rules())


# ------------------------------------------------------------------ audits


def quarantine_bad_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every raw call; write the clean and the quarantined rows."""
    i = Inputs(spark, source_dir)
    base = job_dir(spark, "quarantine_bad_calls", source_dir)
    validated = audits.validate_calls(i.raw_calls(), i.months)
    clean_path, quarantine_path = f"{base}/clean_calls", f"{base}/quarantined_calls"
    audits.clean(validated).write.mode("overwrite").parquet(clean_path)
    audits.quarantined(validated).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def rate_card_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, repeated, conflicting, zero or NULL prices on both rate cards, and vendors without a rule."""
    i = Inputs(spark, source_dir)
    return audits.rate_card_audit(i.raw_calls(), i.client_rates(), i.carrier_rates(), i.vendor_rules())


def unrated_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls and seconds that cannot be billed, by ledger status and file month."""
    return audits.unrated_traffic(Inputs(spark, source_dir).ledger())


def unknown_vendor_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic on carrier vendors that have no rating rule."""
    i = Inputs(spark, source_dir)
    return audits.unknown_vendor_traffic(i.staged(), i.carrier_rates(), i.vendor_rules())


def customer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names that differ only in case, surrounding white space or Unicode form."""
    return audits.customer_name_variants(Inputs(spark, source_dir).staged())


def account_customer_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts billed under more than one folded customer name."""
    return audits.account_customer_conflicts(Inputs(spark, source_dir).staged())


def duplicate_call_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated call rows per file month."""
    return audits.duplicate_call_rows(Inputs(spark, source_dir).raw_calls())


def origin_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw call-origin value with its volume and the client rate it receives."""
    return audits.origin_value_audit(Inputs(spark, source_dir).staged())


def loss_making_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose billable calls cost more than they bill."""
    return audits.loss_making_accounts(Inputs(spark, source_dir).account_traffic())


def zero_price_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that bill nothing while their calls still cost carrier money."""
    return audits.zero_price_accounts(Inputs(spark, source_dir).account_traffic())


def late_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late calls per file month and how many days before the month they started."""
    i = Inputs(spark, source_dir)
    return audits.late_calls(i.raw_calls(), i.months)


# ----------------------------------------------------------------- traffic


def margin_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per billing file month."""
    return traffic.margin_by_period(Inputs(spark, source_dir).ledger())


def client_monthly_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing, cost and margin per customer and file month, the basis of monthly invoices."""
    return traffic.client_monthly_billing(Inputs(spark, source_dir).ledger())


def client_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, billing in each file month and the month-to-month changes."""
    i = Inputs(spark, source_dir)
    return traffic.client_month_over_month(i.ledger(), [m.period for m in i.months])


def billing_by_call_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing restated by the month each call started rather than the file it came in."""
    return traffic.billing_by_call_month(Inputs(spark, source_dir).ledger())


def billed_time_uplift_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor, how much rounding rules inflate billed carrier time and client minutes."""
    return traffic.billed_time_uplift_by_vendor(Inputs(spark, source_dir).ledger())


def duration_histogram_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Call duration distribution per vendor in fixed buckets, odd durations included."""
    return traffic.duration_histogram_by_vendor(Inputs(spark, source_dir).ledger())


def daily_traffic_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily calls, minutes, billing and cost per client country."""
    return traffic.daily_traffic_by_country(Inputs(spark, source_dir).ledger())


def hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Call volume and billing by UTC hour of day and origin class."""
    return traffic.hourly_traffic_profile(Inputs(spark, source_dir).ledger())


def vendor_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor's share of billable traffic and cost within each client country."""
    return traffic.vendor_share_by_country(Inputs(spark, source_dir).ledger())


def origin_mix_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the share of billable calls and revenue from mobile versus other origins."""
    return traffic.origin_mix_by_client(Inputs(spark, source_dir).ledger())


def number_type_mix_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and carrier number type, billable calls, revenue and cost."""
    return traffic.number_type_mix_by_client(Inputs(spark, source_dir).ledger())


def top_accounts_by_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accounts with the most billed client minutes."""
    return traffic.top_accounts_by_minutes(Inputs(spark, source_dir).account_traffic())


def vendor_monthly_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier cost and billed time per vendor and the month in which the calls started."""
    return traffic.vendor_monthly_cost(Inputs(spark, source_dir).ledger())


def client_call_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, average call length, minutes per call and revenue per minute."""
    return traffic.client_call_profile(Inputs(spark, source_dir).ledger())


# --------------------------------------------------------------- estimates


def approx_duration_percentiles_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate duration percentiles per vendor from mergeable sketches."""
    return estimates.approx_duration_percentiles(Inputs(spark, source_dir).ledger())


def approx_distinct_accounts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls and approximate distinct accounts and customers per call day."""
    return estimates.approx_distinct_by_day(Inputs(spark, source_dir).staged())


def heavy_hitter_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts carrying at least 1% of all staged calls, found in one bounded-memory pass."""
    return estimates.heavy_hitter_accounts(Inputs(spark, source_dir).staged())


def sampled_margin_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing, cost and margin per client country estimated from a Bernoulli sample of billable calls."""
    i = Inputs(spark, source_dir)
    return estimates.sampled_margin_estimate(i.staged(), i.ledger)


def billing_entity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts and folded customer names linked by shared calls into connected billing entities."""
    work_dir(spark)
    return estimates.billing_entity_components(Inputs(spark, source_dir).staged())


def client_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, next month's billing from a least-squares trend over its monthly history."""
    return estimates.client_revenue_forecast(Inputs(spark, source_dir).ledger())


def call_cost_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose cost per billed minute is abnormal for their vendor, carrier country and call-length peers."""
    work_dir(spark)
    return estimates.call_cost_anomalies(Inputs(spark, source_dir).ledger())


# ------------------------------------------------------ runs and loads


def report_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six legacy reports in print order, every line numbered, written ready to hand out."""
    base = job_dir(spark, "report_book", source_dir)
    i = Inputs(spark, source_dir)
    built = i.legacy_reports(i.call_groups(f"{base}/call_groups"), base)
    return book.write_in_order(book.book_lines(built), f"{base}/sorted", f"{base}/book")


def monthly_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the calls once, then write the six legacy reports from that one
    staged table; returns one row per written report with its row count."""
    i = Inputs(spark, source_dir)
    base = job_dir(spark, "monthly_report_run", source_dir)
    staged_path = f"{base}/staged_calls"
    staging.write_staged(i.raw_calls(), staged_path, [m.period for m in i.months])
    staged = staging.read_staged_table(spark, staged_path)
    groups = i.call_groups(f"{base}/call_groups", staged)
    counts = []
    for name, report in i.legacy_reports(groups, base).items():
        path = f"{base}/{name}"
        report.write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), F.col("rows").cast("long")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), counts)


def _rate_month(i: Inputs, period: str) -> DataFrame:
    month = next(m for m in i.months if m.period == period)
    staged = staging.staged_calls(tables.read_month(i.spark, i.folder, month))
    return ledger_plan.call_ledger(staged, i.client_rates(), i.carrier_rates(), i.vendor_rules())


def incremental_month_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load Jan, Feb, March and Feb again, each replacing its period in the
    ledger table; the result equals a single full load."""
    i = Inputs(spark, source_dir)
    path = job_dir(spark, "incremental_month_load", source_dir) + "/ledger"
    order = [m.period for m in i.months] + [i.months[1].period]
    written = []
    loads.run_loads(order, lambda p: written.append(loads.load_month_into_ledger(_rate_month(i, p), path, p)))
    return loads.read_loaded_ledger(spark, path, written[-1])


def invoice_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each month's file into the invoice table, in file order."""
    i = Inputs(spark, source_dir)
    base = job_dir(spark, "invoice_merge", source_dir)
    contributions, invoices = f"{base}/contributions", f"{base}/invoices"
    order = [m.period for m in i.months]
    loads.run_loads(
        order, lambda p: loads.merge_invoice_month(spark, _rate_month(i, p), contributions, invoices, p)
    )
    return spark.read.parquet(invoices)


def margin_summary_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep sums of the rated calls, replaced month by month, and derive the margin pivot and rate scenarios from them."""
    i = Inputs(spark, source_dir)
    base = job_dir(spark, "margin_summary_refresh", source_dir)
    written = []

    def load(period: str) -> None:
        rows = summaries.call_summary(_rate_month(i, period))
        ledger_plan.replace_period(rows, f"{base}/summary", period)
        written.append(rows)

    loads.run_loads([m.period for m in i.months] + [i.months[1].period], load)
    summary = spark.read.schema(written[-1].schema).parquet(f"{base}/summary").select(*written[-1].columns)
    rated = summaries.as_ledger(summary)
    pivot = margins.margin_cube(rated, ["customer", "country", "vendor", "number_type"], calls=F.col("calls"))
    pivot.write.mode("overwrite").parquet(f"{base}/margin_pivot")
    analyses.rate_change_impact(rated, i.scenarios()).write.mode("overwrite").parquet(f"{base}/rate_change_impact")
    return summary


# --------------------------------------------------------------- streaming


def _stream_inputs(spark: SparkSession, source_dir: str, job: str):
    i = Inputs(spark, source_dir)
    rated = stream_jobs.rated_stream(
        spark, i.folder, i.client_rates(), i.carrier_rates(), i.vendor_rules()
    )
    return rated, job_dir(spark, job, source_dir)


def streaming_call_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate calls as they arrive and append them to the ledger table."""
    rated, base = _stream_inputs(spark, source_dir, "streaming_call_rating")
    stream_jobs.stream_ledger(rated, f"{base}/ledger", f"{base}/checkpoint")
    schema = rated.select(*ledger_plan.LEDGER_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{base}/ledger").select(*ledger_plan.LEDGER_COLUMNS)


def streaming_daily_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily margin per client country kept up to date as call files arrive."""
    rated, base = _stream_inputs(spark, source_dir, "streaming_daily_margin")
    written = stream_jobs.stream_daily_margin(rated, f"{base}/table", f"{base}/checkpoint")
    return stream_jobs.read_daily_margin(spark, f"{base}/table", written)


def streaming_client_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running client spend per customer kept up to date as call files arrive."""
    rated, base = _stream_inputs(spark, source_dir, "streaming_client_spend")
    written = stream_jobs.stream_client_spend(rated, f"{base}/table", f"{base}/checkpoint")
    return stream_jobs.read_client_spend(spark, f"{base}/table", written)


def streaming_hourly_vendor_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly carrier cost per vendor kept up to date as call files arrive."""
    rated, base = _stream_inputs(spark, source_dir, "streaming_hourly_vendor_cost")
    written = stream_jobs.stream_hourly_vendor_cost(rated, f"{base}/table", f"{base}/checkpoint")
    return stream_jobs.read_hourly_vendor_cost(spark, f"{base}/table", written)


def spend_threshold_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first day each customer's cumulative billing reaches each spend threshold, as files arrive."""
    rated, base = _stream_inputs(spark, source_dir, "spend_threshold_alerts")
    stream_jobs.stream_spend_alerts(rated, f"{base}/day_revenue", f"{base}/alerts", f"{base}/checkpoint")
    return stream_jobs.read_spend_alerts(spark, f"{base}/alerts")
