"""Approximate summaries, audit sampling and supplier name clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import label, post_code_key, squashed_key, text_key
from ledgerhouse.operators import graph, sketches
from ledgerhouse.operators.sampling import stratified_sample
from ledgerhouse.operators.star import member_labels
from ledgerhouse.plans.ledger import ledger_frame
from ledgerhouse.schemas import CLEAN_LEDGER_COLUMNS
from ledgerhouse.sources import tables
from ledgerhouse.sources.scratch import stored


def approx_distinct_suppliers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct suppliers (text keys) paid in each month, within 5%."""
    ledger = ledger_frame(spark, data_dir).where(F.col("clean_date").isNotNull() & F.col("clean_supplier").isNotNull())
    keyed = ledger.select(
        F.year("clean_date").alias("year"), F.month("clean_date").alias("month"), text_key("clean_supplier").alias("_tk")
    )
    return sketches.approx_distinct(keyed, ["year", "month"], "_tk", "approx_suppliers")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile amount per expense type, within 1% of rank."""
    ledger = ledger_frame(spark, data_dir)
    typed = ledger.where(F.col("clean_expense_type").isNotNull() & F.col("clean_amount").isNotNull()).withColumn(
        "_tk", text_key("clean_expense_type")
    )
    q = sketches.approx_quantiles(typed, ["_tk"], "clean_amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    named = q.join(member_labels(ledger, "clean_expense_type", "expense_type"), "_tk")
    return named.select("expense_type", "amounts", "p50", "p90", "p99")


def approx_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers holding the most payment lines: all with 1% of lines or more,
    none under 0.5%, counts within 0.5% of lines."""
    ledger = ledger_frame(spark, data_dir)
    keyed = ledger.where(F.col("clean_supplier").isNotNull()).withColumn("_tk", text_key("clean_supplier"))
    hitters = sketches.heavy_hitters(keyed, "_tk", 0.0075)
    named = hitters.join(member_labels(ledger, "clean_supplier", "supplier_name"), "_tk")
    return named.select("supplier_name", F.col("approx_rows").cast("bigint").alias("approx_rows"))


def audit_sample_by_area(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20150701) -> DataFrame:
    """About one ledger line in a hundred per expense area (NULL area is a stratum), at least one each.

    The draw is repeatable for a seed.
    """
    ledger = stored(ledger_frame(spark, data_dir))
    # Stored, the labels are known to be few, and the lines stay where they are when joined to them.
    labels = stored(member_labels(ledger, "clean_expense_area", "stratum"))
    keyed = ledger.withColumn("_tk", text_key("clean_expense_area"))
    with_stratum = keyed.join(labels, "_tk", "left").drop("_tk")
    sample = stratified_sample(with_stratum, "stratum", fraction, seed)
    return sample.select(*CLEAN_LEDGER_COLUMNS, "stratum")


def supplier_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier spellings grouped transitively through shared squashed keys and post codes."""
    rows = tables.payment_rows(spark, data_dir, ["supplier", "supplier_post_code"]).where(F.col("supplier").isNotNull())
    nodes = rows.select(label("supplier").alias("node"), post_code_key("supplier_post_code").alias("pc"))
    by_key = nodes.select("node", F.concat(F.lit("k:"), squashed_key("node")).alias("group"))
    by_post_code = nodes.where(F.col("pc").isNotNull()).select("node", F.concat(F.lit("p:"), F.col("pc")).alias("group"))
    components = graph.connected_components(by_key.unionByName(by_post_code).distinct())
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("supplier"), F.col("component").alias("cluster"), "cluster_size"
    )
