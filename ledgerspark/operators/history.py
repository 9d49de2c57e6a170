"""Type-2 history of the chart of accounts.

The history is keyed by the account number exactly as stored.  A key seen for
the first time opens a version; a strictly newer ``updated_at`` closes the
open version at that moment and opens another.  Edits without a newer
``updated_at``, keys missing from an extract and repeated runs change nothing.
Versions of a key never overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHART_COLUMNS = [
    "account_number", "account_name", "account_category", "account_sub_category",
    "financial_statement", "normal_balance", "is_active", "updated_at",
]
HISTORY_COLUMNS = CHART_COLUMNS + ["scd_id", "valid_from", "valid_to"]


def _scd_id(key: str = "account_number", ts: str = "updated_at") -> F.Column:
    return F.md5(F.concat_ws("|", F.col(key), F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def _latest_per_key(df: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per key (and extra keys): the row with the latest updated_at."""
    rest = [c for c in CHART_COLUMNS if c not in ("account_number", "updated_at")]
    pick = F.max(F.struct("updated_at", *rest)).alias("_r")
    return df.groupBy("account_number", *extra_keys).agg(pick).select(
        "account_number", *extra_keys, *[F.col(f"_r.{c}").alias(c) for c in ["updated_at", *rest]]
    )


def snapshot_run(history: DataFrame | None, source: DataFrame) -> DataFrame:
    """Apply one snapshot run of ``source`` (a full extract) to ``history``."""
    src = _latest_per_key(source).select(*CHART_COLUMNS)
    new_versions = src.withColumns({"scd_id": _scd_id(), "valid_from": F.col("updated_at"), "valid_to": F.lit(None).cast("timestamp_ntz")})
    if history is None:
        return new_versions.select(*HISTORY_COLUMNS)
    open_ = history.where(F.col("valid_to").isNull()).select("account_number", F.col("updated_at").alias("_open_at"))
    joined = src.join(open_, "account_number", "left")
    opened = joined.where(F.col("_open_at").isNull() | (F.col("updated_at") > F.col("_open_at")))
    changes = opened.select(*CHART_COLUMNS, F.col("_open_at"))
    to_close = changes.where(F.col("_open_at").isNotNull()).select(
        "account_number", F.col("updated_at").alias("_close_at")
    )
    kept = history.join(to_close, "account_number", "left").withColumn(
        "valid_to",
        F.when(F.col("valid_to").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at")).otherwise(F.col("valid_to")),
    ).select(*HISTORY_COLUMNS)
    fresh = changes.drop("_open_at").withColumns(
        {"scd_id": _scd_id(), "valid_from": F.col("updated_at"), "valid_to": F.lit(None).cast("timestamp_ntz")}
    ).select(*HISTORY_COLUMNS)
    return kept.unionByName(fresh)


def snapshot_history(extracts: DataFrame, run_col: str = "extract_date") -> DataFrame:
    """History after replaying every extract in ``run_col`` order, from empty.

    Equivalent to applying :func:`snapshot_run` extract by extract, computed in
    one pass: a row opens a version when its ``updated_at`` is later than every
    ``updated_at`` of the key in earlier extracts.  Windows are per key, so a
    task holds at most one row per extract for a key.
    """
    per_run = _latest_per_key(extracts, (run_col,))
    w = Window.partitionBy("account_number").orderBy(run_col)
    before = F.max("updated_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    versions = per_run.withColumn("_prev", before).where(F.col("_prev").isNull() | (F.col("updated_at") > F.col("_prev")))
    wv = Window.partitionBy("account_number").orderBy("updated_at")
    return versions.select(
        *CHART_COLUMNS,
        _scd_id().alias("scd_id"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(wv).alias("valid_to"),
    )


def accounts_as_of(history: DataFrame, moment) -> DataFrame:
    """The account versions valid at ``moment``: one row per account number."""
    # from text, so the wall-clock moment does not pass through any time zone
    text = moment.isoformat(sep=" ") if hasattr(moment, "isoformat") else str(moment)
    t = F.lit(text).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select(
        *CHART_COLUMNS, "valid_from", "valid_to"
    )


def account_change_log(history: DataFrame) -> DataFrame:
    """One row per pair of consecutive versions of an account, newest values beside the old."""
    w = Window.partitionBy("account_number").orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in ("account_name", "account_category", "is_active")}
    return (
        history.select(
            "account_number",
            F.col("valid_from").alias("changed_at"),
            prev["account_name"].alias("old_account_name"),
            F.col("account_name").alias("new_account_name"),
            prev["account_category"].alias("old_account_category"),
            F.col("account_category").alias("new_account_category"),
            prev["is_active"].alias("old_is_active"),
            F.col("is_active").alias("new_is_active"),
            F.row_number().over(w).alias("_n"),
        )
        .where(F.col("_n") > 1)
        .drop("_n")
    )
