"""The console's stored query templates, run by name and listed by category."""

from __future__ import annotations

import datetime as _dt
import inspect
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import templates
from quarry.plans.console import log_query
from quarry.sources.store import new_run_root
from quarry.sources.tables import literal_rows


class Template(NamedTuple):
    category: str
    run: object


TEMPLATES = {
    "active_users_over_age": Template("user_analysis", templates.active_users_over_age),
    "recent_signups": Template("user_analysis", templates.recent_signups),
    "age_distribution": Template("analytics", templates.age_distribution),
    "activity_by_signup_period": Template("analytics", templates.activity_by_signup_period),
    "data_quality_check": Template("data_quality", templates.data_quality_check),
}


def parameters(name: str) -> dict[str, object]:
    """A template's parameters with their defaults."""
    if name not in TEMPLATES:
        raise ValueError(f"unknown template {name!r}; there are {sorted(TEMPLATES)}")
    found = inspect.signature(TEMPLATES[name].run).parameters.values()
    return {p.name: p.default for p in found if p.name not in ("spark", "base", "accounts")}


def run_template(spark: SparkSession, base: str, name: str, **given) -> DataFrame:
    """Run one template by name. Parameters are only ever bound as values; unknown ones are an error."""
    unknown = set(given) - set(parameters(name))
    if unknown:
        raise ValueError(f"template {name} has no parameters {sorted(unknown)}; it has {sorted(parameters(name))}")
    return TEMPLATES[name].run(spark, base, **given)


def template_report(spark: SparkSession, base: str, name: str | None = None, category: str | None = None,
                    store_root: str | None = None, **given) -> DataFrame:
    """Run the templates (all, one, or those of a category) and say what each returned; every run is logged.

    Parameters go to the templates that have them; one that no chosen template has is an error.
    """
    root = store_root or new_run_root(spark, "templates")
    chosen = [n for n, t in TEMPLATES.items() if name in (None, n) and category in (None, t.category)]
    if not chosen:
        raise ValueError(f"no template named {name!r} in category {category!r}")
    unknown = set(given) - {p for n in chosen for p in parameters(n)}
    if unknown:
        raise ValueError(f"no chosen template has parameters {sorted(unknown)}")
    rows = []
    for n in chosen:
        own = {k: v for k, v in given.items() if k in parameters(n)}
        started = time.monotonic()
        result = run_template(spark, base, n, **own)
        count = result.count()
        log_query(spark, root, f"template {n} {own}", _dt.datetime.now(_dt.timezone.utc), time.monotonic() - started, count, len(result.columns))
        rows.append((n, TEMPLATES[n].category, count, result.columns))
    return literal_rows(spark, rows, "template string, category string, row_count bigint, columns array<string>")
