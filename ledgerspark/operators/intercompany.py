"""Postings between the group's own entities, and the group's totals without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import trim_spaces
from ledgerspark.operators.facts import journal_entry_id
from ledgerspark.operators.metrics import align_on_keys, dec_combine


def counterparts(partners: DataFrame) -> DataFrame:
    """The counterpart of each ledger line: the latest delivered, then the lowest in text order, NULL last."""
    text = ["journal_number", "company_code", "partner_company_code"]
    lines = partners.withColumns({c: trim_spaces(c) for c in text}).withColumn("journal_entry_id", journal_entry_id())
    delivered = lines.groupBy("journal_entry_id", "extracted_at").agg(F.min("partner_company_code").alias("partner"))
    return delivered.groupBy("journal_entry_id").agg(F.max_by("partner", "extracted_at").alias("counterpart_id"))


def intercompany_movement(journal: DataFrame, partners: DataFrame, entities: DataFrame) -> DataFrame:
    """Monthly movement of each intercompany entity against each counterpart, beside the counterpart's own.

    ``difference`` adds both sides: what would be left after eliminating them.
    """
    between = journal.join(counterparts(partners), "journal_entry_id").where("counterpart_id != entity_id")
    sums = between.groupBy(F.trunc("posting_date", "month").alias("metric_time__month"), "entity_id", "counterpart_id").agg(
        F.sum("reporting_amount").alias("movement"), F.count_distinct("journal_entry_id").alias("line_count")
    )
    mirrored = sums.toDF("metric_time__month", "counterpart_id", "entity_id", "counterpart_movement", "counterpart_line_count")
    keys = ["metric_time__month", "entity_id", "counterpart_id"]
    both = align_on_keys([sums, mirrored], keys).join(entities.where("is_intercompany").select("entity_id"), "entity_id", "left_semi")
    filled = both.select(
        *keys,
        *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for side in ("", "counterpart_") for c, t in ((f"{side}movement", "decimal(38,10)"), (f"{side}line_count", "long"))],
    )
    return filled.withColumn("difference", dec_combine((1, F.col("movement")), (1, F.col("counterpart_movement")), scale=10))


def consolidate_groups(journal: DataFrame, partners: DataFrame, entities: DataFrame) -> DataFrame:
    """Monthly ledger totals per consolidation group, with and without postings inside the group."""
    groups = entities.groupBy("entity_id").agg(F.min("consolidation_group").alias("consolidation_group"))
    other = groups.select(F.col("entity_id").alias("counterpart_id"), F.col("consolidation_group").alias("counterpart_group"))
    lines = (
        journal.join(counterparts(partners), "journal_entry_id", "left").join(groups, "entity_id", "left").join(other, "counterpart_id", "left")
    )
    inside = (F.col("counterpart_id") != F.col("entity_id")) & (F.col("counterpart_group") == F.col("consolidation_group"))
    keys = [F.trunc("posting_date", "month").alias("metric_time__month"), "consolidation_group", "financial_statement_line", "account_category"]
    totals = lines.groupBy(*keys).agg(
        F.sum("reporting_amount").cast("decimal(38,10)").alias("combined_amount"),
        F.coalesce(F.sum(F.when(inside, F.col("reporting_amount"))), F.lit(0)).cast("decimal(38,10)").alias("eliminated_amount"),
    )
    return totals.withColumn("consolidated_amount", dec_combine((1, F.col("combined_amount")), (-1, F.col("eliminated_amount")), scale=10))
