"""Column profiles over a rolling year, merged from one stored summary per landing month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.times import month_index, utc_month
from tierflow.session import new_run_folder
from tierflow.sinks.tables import TableStore
from tierflow.sources.feeds import read_feed

PAYMENT_COLUMNS = ("payment_id", "customer_id", "payment_date", "payment_status", "payment_method", "currency")
# Sketch sizes: distinct counts are off by 0.8 % (one standard deviation), ranks by less than 0.5 %.
DISTINCT_SIZE, RANK_SIZE = 14, 1000


def summarise_months(rows: DataFrame, columns: Sequence[str], ranked: Sequence[str] = ()) -> DataFrame:
    """One row per UTC month of ``landed_at`` and column: counts, a sketch of its distinct values and, if ``ranked``, of their ranks.

    Summaries of any two parts of the rows can be merged into that of both. All columns are read in one pass.
    """
    own = []
    for c in columns:
        own += [F.count(c).alias(f"{c}_filled"), F.hll_sketch_agg(F.col(c).cast("string"), DISTINCT_SIZE).alias(f"{c}_distinct")]
        if c in ranked:
            own.append(F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(RANK_SIZE)).alias(f"{c}_ranks"))
    wide = rows.groupBy(utc_month("landed_at").alias("month")).agg(F.count("*").alias("row_count"), *own)
    each = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}_filled").alias("filled"), F.col(f"{c}_distinct").alias("distinct_values"),
            (F.col(f"{c}_ranks") if c in ranked else F.lit(None).cast("binary")).alias("ranks"),
        )
        for c in columns
    ]
    return wide.select("month", "row_count", F.explode(F.array(*each)).alias("c")).select("month", "row_count", "c.*")


def rolling_profile(summaries: DataFrame, months: int = 12) -> DataFrame:
    """The profile of each month and the ``months - 1`` before it, from summaries alone.

    ``median`` and ``p95`` are values that occur, for columns with ranks; NULL without values.
    """
    index = month_index("month")
    ends = summaries.select("column_name", "month", index.alias("end")).distinct()
    covered = summaries.withColumn("end", F.explode(F.sequence(index, index + months - 1))).drop("month")
    merged = covered.groupBy("column_name", "end").agg(
        F.sum("row_count").alias("row_count"), F.sum("filled").alias("filled"), F.hll_union_agg("distinct_values").alias("distinct_values"),
        F.kll_merge_agg_double(F.when(F.col("filled") > 0, F.col("ranks"))).alias("ranks"), F.max(F.col("ranks").isNotNull()).alias("ranked"),
    )

    def quantile(rank: float) -> F.Column:
        return F.when(F.col("ranked") & (F.col("filled") > 0), F.kll_sketch_get_quantile_double("ranks", F.lit(rank)))

    return merged.join(ends, ["column_name", "end"]).select(
        "month", "column_name", "row_count", (F.col("row_count") - F.col("filled")).alias("null_count"),
        F.hll_sketch_estimate("distinct_values").alias("distinct_count"), quantile(0.5).alias("median"), quantile(0.95).alias("p95"),
    )


def rolling_payment_profile(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Payments and their amounts over the year up to each landing month."""
    store = TableStore(spark, new_run_folder(spark, "payment-profile"))
    store.append(summarise_months(read_feed(spark, feed_folder, "payment_feed"), PAYMENT_COLUMNS), "audit", "payment_months")
    store.append(summarise_months(read_feed(spark, feed_folder, "payment_amount_feed"), ["amount"], ["amount"]), "audit", "payment_months")
    return rolling_profile(store.read("audit", "payment_months"))
