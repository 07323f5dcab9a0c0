"""Runnable jobs over raw feed snapshots, one per reporting or cleaning table.

Each job takes the session and the folder holding the feed snapshots
(``customer_feed``, ``address_feed``, ``order_feed``, ``payment_feed``,
``refund_feed``, ``card_files``), runs the flow into a fresh table store under
the shared storage folder, and returns the requested table as a DataFrame
read back from storage (which also cuts the lineage).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.text import parse_integer_text
from tierflow.operators.quality import orphan_rows, union_checks
from tierflow.operators.rows import ensure_parallelism
from tierflow.plans import reports, retail
from tierflow.plans.quality_suite import gate, log_checks, standard_checks
from tierflow.session import new_run_folder
from tierflow.sinks.export import export_csv as write_csv
from tierflow.sinks.export import read_csv_text
from tierflow.sinks.tables import TableStore
from tierflow.sources import feeds

# The month range sliced_kpis keeps, inclusive; its states are those of states_a_to_m.
FIRST_MONTH, LAST_MONTH = "2024-01", "2024-06"
# The fixed run times of the two audit-history runs.
HISTORY_RUN_TIMES = (
    datetime(2026, 1, 2, 3, 0, 0, tzinfo=timezone.utc),
    datetime(2026, 1, 3, 3, 0, 0, tzinfo=timezone.utc),
)


def states_a_to_m():
    """Billing states whose first character lies between ``A`` and ``M``."""
    first = F.substring(F.col("billing_state"), 1, 1)
    return (first >= F.lit("A")) & (first <= F.lit("M"))


class RetailRun:
    """One run of the retail flow over feed snapshots, with its own table store.

    Tables are built on first use and kept in the store, so a job that needs
    gold builds silver once and reads it back from storage.
    """

    SILVER_BUILD = {
        "customers": ("customer_feed", feeds.bronze_customers_from_snapshot, retail.clean_customers, retail.CUSTOMER_KEYS),
        "addresses": ("address_feed", feeds.bronze_addresses_from_snapshot, retail.clean_addresses, retail.ADDRESS_KEYS),
        "orders": ("order_feed", feeds.bronze_orders_from_snapshot, retail.clean_orders, retail.ORDER_KEYS),
        "payments": ("payment_feed", feeds.bronze_payments_from_snapshot, retail.clean_payments, retail.PAYMENT_KEYS),
        "refunds": ("refund_feed", feeds.bronze_refunds_from_snapshot, retail.clean_refunds, retail.REFUND_KEYS),
        "memberships": ("card_files", feeds.bronze_memberships_from_snapshot, retail.clean_memberships, retail.MEMBERSHIP_KEYS),
    }

    def __init__(self, spark: SparkSession, feed_folder: str, store: TableStore | None = None):
        self.spark = spark
        self.feed_folder = feed_folder
        self.store = store or TableStore(spark, new_run_folder(spark, "retail"))
        self._tables: dict[tuple[str, str], DataFrame] = {}

    def bronze(self, name: str) -> DataFrame:
        feed, to_bronze, _, _ = self.SILVER_BUILD[name]
        return to_bronze(ensure_parallelism(feeds.read_feed(self.spark, self.feed_folder, feed)))

    def silver(self, name: str) -> DataFrame:
        key = ("silver", name)
        if key not in self._tables:
            _, _, clean, keys = self.SILVER_BUILD[name]
            self._tables[key] = self.store.upsert(clean(self.bronze(name)), "silver", name, keys)
        return self._tables[key]

    def gold(self, name: str) -> DataFrame:
        key = ("gold", name)
        if key not in self._tables:
            if name == "order_summary_monthly":
                df = retail.build_monthly_order_summary(self.silver("orders"))
            elif name == "customer_address":
                df = retail.build_customer_address(self.silver("customers"), self.silver("addresses"))
            else:
                raise KeyError(name)
            self._tables[key] = self.store.overwrite(df, "gold", name)
        return self._tables[key]

    def sales(self) -> DataFrame:
        return reports.sales_with_customer(self.gold("order_summary_monthly"), self.gold("customer_address"))

    def checks(self, run_timestamp: datetime | None = None) -> DataFrame:
        silver = {n: self.silver(n) for n in ("customers", "payments", "refunds", "addresses", "orders")}
        bronze = {n: self.bronze(n) for n in ("customers", "payments", "refunds")}
        return standard_checks(silver, bronze, run_timestamp)


def silver_customers(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Newest typed record per customer, upserted into silver customers."""
    return RetailRun(spark, feed_folder).silver("customers")


def silver_addresses(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Shipping and billing addresses pivoted to one row per customer id text."""
    return RetailRun(spark, feed_folder).silver("addresses")


def silver_orders(spark: SparkSession, feed_folder: str) -> DataFrame:
    """One row per distinct order item parsed from the raw order text."""
    return RetailRun(spark, feed_folder).silver("orders")


def silver_payments(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Payments with UTC date, time of day and decoded status."""
    return RetailRun(spark, feed_folder).silver("payments")


def silver_refunds(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Refunds with UTC date, time of day and the reason split from its source."""
    return RetailRun(spark, feed_folder).silver("refunds")


def silver_memberships(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Membership cards keyed by the customer id in their file name."""
    return RetailRun(spark, feed_folder).silver("memberships")


def unparseable_orders(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Order lines still not JSON after the date repair, written to their own quarantine table."""
    run = RetailRun(spark, feed_folder)
    return run.store.overwrite(retail.unparseable_orders(run.bronze("orders")), "quarantine", "orders")


def gold_order_summary_monthly(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Orders, items and revenue per customer per UTC month (the flagship table)."""
    return RetailRun(spark, feed_folder).gold("order_summary_monthly")


def gold_customer_address(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Customers joined with their pivoted addresses."""
    return RetailRun(spark, feed_folder).gold("customer_address")


def sales_with_customer(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Monthly summary rows linked to customer profile and addresses."""
    return RetailRun(spark, feed_folder).sales()


def top_customers(spark: SparkSession, feed_folder: str) -> DataFrame:
    """The ten customer names with the most revenue."""
    return reports.top_customers(RetailRun(spark, feed_folder).sales(), 10)


def customer_detail(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Per (name, email): orders, revenue, revenue per customer."""
    return reports.customer_detail(RetailRun(spark, feed_folder).sales())


def sales_kpis(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Headline sales figures over the whole monthly summary."""
    return reports.sales_kpis(RetailRun(spark, feed_folder).gold("order_summary_monthly"))


def revenue_by_month(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Revenue per calendar month keyed by its first day."""
    return reports.revenue_by_month(RetailRun(spark, feed_folder).gold("order_summary_monthly"))


def revenue_by_state(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Revenue per billing state."""
    return reports.revenue_by_state(RetailRun(spark, feed_folder).sales())


def sliced_kpis(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Headline figures for 2024-01 to 2024-06 and billing states starting A to M."""
    return reports.sliced_kpis(RetailRun(spark, feed_folder).sales(), FIRST_MONTH, LAST_MONTH, state_filter=states_a_to_m())


def revenue_mom(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Month-over-month revenue change against the previous calendar month."""
    return reports.revenue_mom(RetailRun(spark, feed_folder).gold("order_summary_monthly"))


def dq_suite(spark: SparkSession, feed_folder: str, run_timestamp: datetime | None = None) -> DataFrame:
    """The sixteen standard checks on the silver tables, appended to the audit table."""
    run = RetailRun(spark, feed_folder)
    return log_checks(run.store, run.checks(run_timestamp or HISTORY_RUN_TIMES[0]))


def dq_gate(spark: SparkSession, feed_folder: str, run_timestamp: datetime | None = None, raise_on_failure: bool = False) -> DataFrame:
    """The failed checks of one logged run; with ``raise_on_failure`` the job ends in error when any failed."""
    run = RetailRun(spark, feed_folder)
    written = log_checks(run.store, run.checks(run_timestamp or HISTORY_RUN_TIMES[0]))
    if raise_on_failure:
        return gate(written)
    return written.where(F.col("status") == "FAIL")


def audit_history(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Two check runs appended to one audit table; both remain readable."""
    run = RetailRun(spark, feed_folder)
    for ts in HISTORY_RUN_TIMES:
        log_checks(run.store, run.checks(ts))
    return run.store.read("audit", "dq_results")


# Customers landed before this instant form the first wave; the rest are the update wave.
WAVE_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)


def upsert_customers_by_wave(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Silver customers built from the first landing wave, then upserted with the later wave."""
    run = RetailRun(spark, feed_folder)
    feed = feeds.read_feed(spark, feed_folder, "customer_feed")
    landed = F.col("landed_at")
    early = feed.where(landed < F.lit(WAVE_CUTOFF))
    late = feed.where(landed >= F.lit(WAVE_CUTOFF))
    run.store.upsert(_clean_customers(early), "silver", "customers", retail.CUSTOMER_KEYS)
    return run.store.upsert(_clean_customers(late), "silver", "customers", retail.CUSTOMER_KEYS)


def _clean_customers(feed: DataFrame) -> DataFrame:
    return retail.clean_customers(feeds.bronze_customers_from_snapshot(feed))


def export_csv(spark: SparkSession, feed_folder: str) -> DataFrame:
    """The monthly summary exported twice to one CSV folder, read back as text."""
    run = RetailRun(spark, feed_folder)
    summary = run.gold("order_summary_monthly")
    folder = f"{run.store.root}/exports/order_summary_monthly"
    write_csv(summary, folder)
    write_csv(summary, folder)
    return read_csv_text(spark, folder)


def referential_integrity(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Silver rows whose reference to another silver table finds no row there.

    Addresses, payments and monthly sales should point at a known customer,
    refunds at a known payment; each line counts the referencing rows with a
    key and those left without a match.
    """
    run = RetailRun(spark, feed_folder)
    customers, payments = run.silver("customers"), run.silver("payments")
    addresses = run.silver("addresses").select(parse_integer_text("customer_id").alias("customer_id"))
    return union_checks([
        orphan_rows(addresses, "customer_id", customers, "customer_id", child_table="addresses", parent_table="customers"),
        orphan_rows(payments, "customer_id", customers, "customer_id", child_table="payments", parent_table="customers"),
        orphan_rows(run.silver("refunds"), "payment_id", payments, "payment_id", child_table="refunds", parent_table="payments"),
        orphan_rows(run.gold("order_summary_monthly"), "customer_id", customers, "customer_id",
                    child_table="order_summary_monthly", parent_table="customers"),
    ])
