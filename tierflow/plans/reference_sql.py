"""Independent SQL statements (DuckDB dialect) of what the retail jobs compute.

Each ``sql/<name>.sql`` file states one table over the raw feed snapshots
registered as views under their own names (``customer_feed``, ``order_feed``,
…). A statement may read earlier statements by name; ``reference_sql`` inlines
those as common table expressions. Tests run them in DuckDB and compare the
rows with the Spark jobs' results.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Which earlier statements each statement reads.
DEPENDS_ON = {
    "silver_customers": ["typed_customers"],
    "customer_history": ["typed_customers"],
    "unsupported_refunds": ["silver_payments", "silver_refunds"],
    "customer_tier_revenue": ["silver_customers", "gold_order_summary_monthly"],
    "customer_retention": ["gold_order_summary_monthly"],
    "refund_rate_by_month": ["silver_payments", "silver_refunds"],
    "bought_together": ["silver_orders"],
    "silver_orders": ["order_documents"],
    "unparseable_orders": ["order_documents"],
    "gold_order_summary_monthly": ["silver_orders"],
    "gold_customer_address": ["silver_customers", "silver_addresses"],
    "sales_with_customer": ["gold_order_summary_monthly", "gold_customer_address"],
    "top_customers": ["sales_with_customer"],
    "customer_detail": ["sales_with_customer"],
    "revenue_by_state": ["sales_with_customer"],
    "sliced_kpis": ["sales_with_customer"],
    "sales_kpis": ["gold_order_summary_monthly"],
    "revenue_by_month": ["gold_order_summary_monthly"],
    "revenue_mom": ["gold_order_summary_monthly"],
    "json_field": ["order_documents"],
    "json_nested_cast": ["order_documents"],
    "udf_full_name": ["silver_customers"],
    "dq_suite": ["silver_customers", "silver_payments", "silver_refunds", "silver_addresses", "silver_orders"],
    "dq_gate": ["dq_suite"],
    "audit_history": ["dq_suite"],
    "export_csv": ["gold_order_summary_monthly"],
    "late_arrivals": ["order_documents"],
    "payment_method_mix": ["silver_payments"],
    "referential_integrity": ["silver_customers", "silver_addresses", "silver_payments", "silver_refunds", "gold_order_summary_monthly"],
}


@cache
def statement(name: str) -> str:
    """The statement text of ``sql/<name>.sql`` without comments or a trailing semicolon."""
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    body = "\n".join(line for line in lines if not line.lstrip().startswith("--"))
    return body.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON.get(name, []):
        _order(dep, seen)
        if dep not in seen:
            seen.append(dep)
    return seen


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The full statement for ``name`` with every statement it reads inlined as a CTE."""
    deps = _order(name, [])
    body = statement(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{statement(d)}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
