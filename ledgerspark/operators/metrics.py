"""Measures, metrics and the generic metric query.

A *measure* is one aggregate over one fact.  A *simple metric* exposes one
measure; a *derived metric* is a formula over simple metrics, evaluated after
aggregation.  ``query_metrics`` groups each fact that a request touches by the
requested dimensions in a single ``agg`` (one scan per fact, partial
aggregation before the shuffle), then aligns the per-fact results on their
keys so that a group missing from one fact gets NULL for that fact's metrics.

Conditional measures sum ``amount`` where a predicate holds and 0 elsewhere,
so a group with rows but no matching rows reports 0, not NULL, and groups of
unrelated accounts still appear with zeros.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import GRAINS, period_start

FACT_DATES = {"journal": "posting_date", "invoices": "invoice_date", "budget": "budget_date"}

# Entity names usable as grouping keys, per fact, and the column each stands for.
ENTITIES: dict[str, dict[str, str]] = {
    "journal": {
        "journal_entry": "journal_entry_id",
        "account": "account_id",
        "cost_center": "cost_center_id",
        "legal_entity": "entity_id",
    },
    "invoices": {"invoice": "invoice_id", "legal_entity": "entity_id"},
    "budget": {"budget_line": "budget_line_id", "account": "account_id", "cost_center": "cost_center_id"},
}

# Categorical dimensions of each fact; the name is the fact's column.
DIMENSIONS: dict[str, tuple[str, ...]] = {
    "journal": (
        "account_category", "account_name", "account_number", "financial_statement_line",
        "cost_center_name", "department", "division", "business_unit", "entity_name", "entity_country",
        "fiscal_year", "fiscal_quarter", "fiscal_period_name", "journal_type", "source_system",
    ),
    "invoices": (
        "revenue_type", "customer_name", "entity_name", "fiscal_year", "fiscal_quarter",
        "fiscal_period_name", "currency_code",
    ),
    "budget": (
        "budget_version", "account_category", "account_name", "cost_center_name", "division",
        "fiscal_year", "fiscal_quarter", "fiscal_period_name",
    ),
}

MONEY2 = "decimal(38,2)"

# Values the conditional measures match, as they stand after staging
# (categories are upper-cased there; the statement name keeps its case).
COGS = "COGS"
OPERATING_EXPENSE = "OPERATING EXPENSE"
CURRENT_ASSETS = "CURRENT ASSETS"
CURRENT_LIABILITIES = "CURRENT LIABILITIES"
REVENUE = "REVENUE"
INCOME_STATEMENT = "Income Statement"
RECEIVABLES_PREFIX = "1200"
DA_NAME_PATTERNS = ("%depreciation%", "%amortization%")  # matched ignoring case


def _sum_if(pred: Column, amount: str) -> Column:
    return F.sum(F.when(pred, F.col(amount)).otherwise(F.lit(0)))


def _is_da() -> Column:
    name = F.col("account_name")
    a, b = DA_NAME_PATTERNS
    return name.ilike(a) | name.ilike(b)


@dataclass(frozen=True)
class Measure:
    fact: str
    agg: Callable[[], Column]


MEASURES: dict[str, Measure] = {
    # journal
    "reporting_amount_total": Measure("journal", lambda: F.sum("reporting_amount")),
    "cogs_amount": Measure("journal", lambda: _sum_if(F.col("account_category") == COGS, "reporting_amount")),
    "opex_amount": Measure("journal", lambda: _sum_if(F.col("account_category") == OPERATING_EXPENSE, "reporting_amount")),
    "da_amount": Measure("journal", lambda: _sum_if(_is_da(), "reporting_amount")),
    "net_income_amount": Measure("journal", lambda: _sum_if(F.col("financial_statement_line") == INCOME_STATEMENT, "reporting_amount")),
    "current_assets_amount": Measure("journal", lambda: _sum_if(F.col("account_category") == CURRENT_ASSETS, "net_amount").cast(MONEY2)),
    "current_liabilities_amount": Measure("journal", lambda: _sum_if(F.col("account_category") == CURRENT_LIABILITIES, "net_amount").cast(MONEY2)),
    "ar_amount": Measure("journal", lambda: _sum_if(F.col("account_number").startswith(RECEIVABLES_PREFIX), "net_amount").cast(MONEY2)),
    "revenue_amount": Measure("journal", lambda: _sum_if(F.col("account_category") == REVENUE, "reporting_amount")),
    "entry_count": Measure("journal", lambda: F.count_distinct("journal_entry_id")),
    # invoices
    "gross_invoice_total": Measure("invoices", lambda: F.sum("invoice_amount").cast(MONEY2)),
    "discount_total": Measure("invoices", lambda: F.sum("discount_amount").cast(MONEY2)),
    "return_total": Measure("invoices", lambda: F.sum("return_amount").cast(MONEY2)),
    "net_revenue_amount": Measure("invoices", lambda: F.sum("net_amount_usd")),
    "invoice_count": Measure("invoices", lambda: F.count_distinct("invoice_id")),
    "customer_count": Measure("invoices", lambda: F.count_distinct("customer_id")),
    # budget
    "budget_amount_total": Measure("budget", lambda: F.sum("budget_amount").cast(MONEY2)),
    "forecast_amount_total": Measure("budget", lambda: F.sum("forecast_amount").cast(MONEY2)),
}

# Simple metric -> measure.
SIMPLE_METRICS: dict[str, str] = {
    "gross_revenue": "gross_invoice_total",
    "net_revenue": "net_revenue_amount",
    "total_discounts": "discount_total",
    "total_returns": "return_total",
    "invoice_count": "invoice_count",
    "active_customers": "customer_count",
    "entry_count": "entry_count",
    "cogs": "cogs_amount",
    "operating_expenses": "opex_amount",
    "depreciation_amortization": "da_amount",
    "net_income": "net_income_amount",
    "actual_gl": "reporting_amount_total",
    "budget_total": "budget_amount_total",
    "forecast_total": "forecast_amount_total",
    "current_assets": "current_assets_amount",
    "current_liabilities": "current_liabilities_amount",
    "accounts_receivable": "ar_amount",
    "ledger_revenue": "revenue_amount",
}


def _scale(c_type: str) -> int:
    return int(c_type.split(",")[1].rstrip(")")) if c_type.startswith("decimal") else 0


def dec_combine(*terms: tuple[int, Column], scale: int) -> Column:
    """Exact sum of signed decimal terms as decimal(38, scale).

    Each step keeps 37 digits so Spark never trims the scale; a NULL term
    makes the result NULL.
    """
    t = f"decimal(37,{scale})"
    acc = None
    for sign, col in terms:
        c = col.cast(t)
        if acc is None:
            acc = c if sign > 0 else -c
        else:
            acc = (acc + c if sign > 0 else acc - c).cast(t)
    return acc.cast(f"decimal(38,{scale})")


def ratio(num: Column, den: Column, factor: float) -> Column:
    """``num * factor / den`` as a double, NULL when ``den`` is 0 or any input is NULL."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") * F.lit(factor) / d)


@dataclass(frozen=True)
class Derived:
    inputs: tuple[str, ...]
    formula: Callable[[Mapping[str, Column]], Column]


def _pnl(m, with_da=False, with_opex=True):
    terms = [(1, m["net_revenue"]), (-1, m["cogs"])]
    if with_opex:
        terms.append((-1, m["operating_expenses"]))
    if with_da:
        terms.append((1, m["depreciation_amortization"]))
    return dec_combine(*terms, scale=10)


DERIVED_METRICS: dict[str, Derived] = {
    "gross_profit": Derived(("net_revenue", "cogs"), lambda m: _pnl(m, with_opex=False)),
    "gross_margin_pct": Derived(
        ("net_revenue", "cogs"), lambda m: ratio(_pnl(m, with_opex=False), m["net_revenue"], 100.0)
    ),
    "operating_income": Derived(("net_revenue", "cogs", "operating_expenses"), lambda m: _pnl(m)),
    "ebitda": Derived(
        ("net_revenue", "cogs", "operating_expenses", "depreciation_amortization"),
        lambda m: _pnl(m, with_da=True),
    ),
    "budget_variance": Derived(
        ("actual_gl", "budget_total"),
        lambda m: dec_combine((1, m["actual_gl"]), (-1, m["budget_total"]), scale=10),
    ),
    "budget_variance_pct": Derived(
        ("actual_gl", "budget_total"),
        lambda m: ratio(dec_combine((1, m["actual_gl"]), (-1, m["budget_total"]), scale=10), m["budget_total"], 100.0),
    ),
    "working_capital": Derived(
        ("current_assets", "current_liabilities"),
        lambda m: dec_combine((1, m["current_assets"]), (-1, m["current_liabilities"]), scale=2),
    ),
    "dso": Derived(("accounts_receivable", "net_revenue"), lambda m: ratio(m["accounts_receivable"], m["net_revenue"], 365.0)),
}

METRICS = tuple(SIMPLE_METRICS) + tuple(DERIVED_METRICS)


def _time_grain(name: str) -> str | None:
    if name.startswith("metric_time__"):
        grain = name[len("metric_time__"):]
        if grain not in GRAINS:
            raise ValueError(f"unknown time grain in {name!r}")
        return grain
    return None


def dimension_column(fact: str, name: str) -> Column:
    """The column of ``fact`` that a dimension name stands for."""
    grain = _time_grain(name)
    if grain is not None:
        return period_start(FACT_DATES[fact], grain).alias(name)
    if name in ENTITIES[fact]:
        return F.col(ENTITIES[fact][name]).alias(name)
    if name in DIMENSIONS[fact]:
        return F.col(name)
    raise ValueError(f"dimension {name!r} is not available on the {fact} fact")


def _simple_inputs(metrics: Sequence[str]) -> list[str]:
    out: list[str] = []
    for m in metrics:
        if m in SIMPLE_METRICS:
            names = [m]
        elif m in DERIVED_METRICS:
            names = list(DERIVED_METRICS[m].inputs)
        else:
            raise ValueError(f"unknown metric {m!r}")
        out.extend(n for n in names if n not in out)
    return out


def query_metrics(
    facts: Mapping[str, DataFrame],
    metrics: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Column] | Column | None = None,
) -> DataFrame:
    """Metrics grouped by dimensions, aligned across facts.

    ``facts`` maps 'journal', 'invoices' and 'budget' to fact DataFrames (only
    those the metrics need are read).  ``by`` lists dimension names in output
    order: categorical columns of the fact, entity names ('legal_entity',
    'account', 'cost_center', ...) or a time grain 'metric_time__<grain>'
    (day, week, month, quarter, year) over each fact's own date.  NULL is a
    group; no keys gives one total row.  ``where`` is a filter applied to the
    fact rows before aggregation: one Column for all facts or a mapping from
    fact name to Column.  Output: the keys, then the metrics, in request order.
    """
    simple = _simple_inputs(metrics)
    per_fact: dict[str, list[str]] = {}
    for m in simple:
        per_fact.setdefault(MEASURES[SIMPLE_METRICS[m]].fact, []).append(m)
    keys = list(by)
    parts = []
    for fact, names in per_fact.items():
        if fact not in facts:
            raise ValueError(f"metrics {names} need the {fact} fact")
        df = facts[fact]
        flt = where.get(fact) if isinstance(where, Mapping) else where
        if flt is not None:
            df = df.where(flt)
        key_cols = [dimension_column(fact, k) for k in keys]
        aggs = [MEASURES[SIMPLE_METRICS[n]].agg().alias(n) for n in names]
        grouped = df.groupBy(*key_cols).agg(*aggs) if key_cols else df.agg(*aggs)
        parts.append(grouped)
    if len(parts) == 1:
        aligned = parts[0]
    else:
        aligned = align_on_keys(parts, keys)
    cols = {n: F.col(n) for n in simple}
    out = [F.col(k) for k in keys]
    for m in metrics:
        if m in SIMPLE_METRICS:
            out.append(F.col(m))
        else:
            out.append(DERIVED_METRICS[m].formula(cols).alias(m))
    return aligned.select(*out)


def align_on_keys(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Null-safe full outer alignment of per-fact aggregates on shared keys.

    The aggregates are stacked and regrouped by the keys; each metric column
    comes from exactly one part, so ``max`` picks its value or NULL when that
    part has no row for the key.  Only already-aggregated rows are shuffled.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    metric_cols = [c for p in parts for c in p.columns if c not in keys]
    aggs = [F.max(c).alias(c) for c in metric_cols]
    if keys:
        return stacked.groupBy(*keys).agg(*aggs)
    return stacked.agg(*aggs)


def metrics_by_time(facts: Mapping[str, DataFrame], metrics: Sequence[str], grain: str, by: Sequence[str] = (), where=None) -> DataFrame:
    """Metrics by ``metric_time__<grain>`` (each fact's own date), then ``by``."""
    return query_metrics(facts, metrics, by=[f"metric_time__{grain}", *by], where=where)


def metrics_by_entity(
    facts: Mapping[str, DataFrame], metrics: Sequence[str], entity: str, grain: str | None = None, where=None
) -> DataFrame:
    """Metrics by an entity key such as 'account', 'cost_center' or 'legal_entity', optionally per time grain."""
    keys = ([f"metric_time__{grain}"] if grain else []) + [entity]
    return query_metrics(facts, metrics, by=keys, where=where)


def metrics_across_facts(
    facts: Mapping[str, DataFrame], metrics: Sequence[str], by: Sequence[str], grain: str | None = None, where=None
) -> DataFrame:
    """Metrics from several facts aligned on keys they share; other keys are rejected."""
    keys = ([f"metric_time__{grain}"] if grain else []) + list(by)
    return query_metrics(facts, metrics, by=keys, where=where)
