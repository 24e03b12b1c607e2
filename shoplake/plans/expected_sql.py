"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

Each ``expected/<name>.sql`` file is one SELECT over the input tables
(``bronze_events``, ``landing_lines``, ``load_history``, ``quality_checks``)
and over the shared relations below, which are defined by the file of the
same name. :func:`expected_sql` prepends the shared relations a query needs as
common table expressions, in dependency order.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared relations, each defined by its own file, in dependency order.
SHARED = (
    "fct_events",
    "fct_event_items",
    "dim_users",
    "dim_sessions",
    "dim_products",
    "dim_campaigns",
    "funnel_daily",
    "revenue_daily",
    "product_performance",
    "campaign_performance",
    "user_revenue",
    "funnel_kpis",
    "key_columns",
    "bad_landing_lines",
)

# Queries whose result is a stored table, stated as that table.
STORED = {
    "build_fct_events": "fct_events",
    "build_fct_event_items": "fct_event_items",
    "build_dim_users": "dim_users",
    "build_dim_sessions": "dim_sessions",
    "build_dim_products": "dim_products",
    "build_dim_campaigns": "dim_campaigns",
    "build_funnel_daily": "funnel_daily",
    "build_revenue_daily": "revenue_daily",
    "build_product_performance": "product_performance",
    "build_campaign_performance": "campaign_performance",
}


def _text(name: str) -> str:
    return resources.files("shoplake.plans").joinpath("expected", f"{name}.sql").read_text().strip()


def available() -> list[str]:
    folder = resources.files("shoplake.plans").joinpath("expected")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return sorted(set(names) - set(SHARED) | set(STORED) | {n for n in SHARED if n in (
        "funnel_kpis", "user_revenue", "bad_landing_lines")})


def _uses(sql: str, relation: str) -> bool:
    return re.search(rf"\b{relation}\b", sql) is not None


def expected_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = f"SELECT * FROM {STORED[name]}" if name in STORED else _text(name)
    needed: list[str] = []
    pending = [body]
    while pending:
        sql = pending.pop()
        for rel in SHARED:
            if rel not in needed and rel != name and _uses(sql, rel):
                needed.append(rel)
                pending.append(_text(rel))
    ordered = [rel for rel in SHARED if rel in needed]
    if not ordered:
        return body
    ctes = ",\n".join(f"{rel} AS (\n{_text(rel)}\n)" for rel in ordered)
    return f"WITH {ctes}\n{body}"
