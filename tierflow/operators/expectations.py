"""Declared expectations on rows: what fails them is logged, set aside with its reasons, or stops the job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.quality import DataQualityError
from tierflow.sinks.tables import TableStore

ACTIONS = ("warn", "drop", "fail")
FAILED = "failed_expectations"


@dataclass(frozen=True)
class Expectation:
    """A condition that rows should meet (NULL is not meeting it), and what happens to those that do not."""

    name: str
    condition: Column
    action: str

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"action must be one of {', '.join(ACTIONS)}, not {self.action!r}")


def apply_expectations(rows: DataFrame, expectations: Sequence[Expectation], store: TableStore, name: str, layer: str = "silver") -> tuple[DataFrame, DataFrame]:
    """Write rows to ``<layer>.<name>``, or to ``quarantine.<name>`` if they fail an expectation that drops; return both.

    Quarantined rows name every expectation they fail in ``failed_expectations``, in the order of the list. The number of
    failing rows per expectation is appended to ``audit.expectations``. If any row fails an expectation of action ``fail``, the job
    ends in error and changes neither table. The rows are computed once.
    """
    unmet = [F.when(~F.coalesce(e.condition, F.lit(False)), F.lit(e.name)) for e in expectations]
    marked = store.staged(rows.withColumn(FAILED, F.array_compact(F.array(*unmet))), layer, name)
    failing = marked.select(F.explode(FAILED).alias("expectation")).groupBy("expectation").count()
    declared = rows.sparkSession.createDataFrame([(e.name, e.action) for e in expectations], "expectation string, action string")
    counts = declared.join(failing, "expectation", "left").select(F.lit(f"{layer}.{name}").alias("table_name"), "expectation", "action", F.coalesce("count", F.lit(0)).alias("failing_rows"), F.current_timestamp().alias("checked_at"))
    logged = store.append(counts, "audit", "expectations")
    stopped = [f"{r.expectation} ({r.failing_rows} rows)" for r in logged.where("action = 'fail' and failing_rows > 0").orderBy("expectation").collect()]
    if stopped:
        raise DataQualityError(f"rows of {layer}.{name} fail {', '.join(stopped)}; nothing was written")
    dropping = F.arrays_overlap(FAILED, F.array(*(F.lit(e.name) for e in expectations if e.action == "drop")).cast("array<string>"))
    passed = store.overwrite(marked.where(~dropping).drop(FAILED), layer, name)
    return passed, store.overwrite(marked.where(dropping).withColumn(FAILED, F.array_join(FAILED, ",")), "quarantine", name)
