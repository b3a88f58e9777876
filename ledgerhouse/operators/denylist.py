"""Supplier denylists: XML documents and the inline blocked-name list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import squashed_key, trimmed_key
from ledgerhouse.functions.xml import read_denylist, repair_xml


def repair_docs(docs: DataFrame) -> DataFrame:
    """doc_id and the repaired text of every document (NULL stays NULL)."""
    return docs.select("doc_id", repair_xml("xml_text").alias("repaired_text"))


def classify_docs(docs: DataFrame) -> DataFrame:
    """Every document with its repaired text, ``entries`` and ``reason``: NULL when usable,
    else 'null', 'malformed' or 'wrong_root'."""
    repaired = docs.select("doc_id", "list_name", repair_xml("xml_text").alias("repaired_text"))
    return repaired.withColumn("doc", read_denylist("repaired_text")).select("*", "doc.reason", "doc.entries").drop("doc")


def invalid_docs(docs: DataFrame) -> DataFrame:
    """Documents that cannot serve as a denylist, with the reason."""
    return classify_docs(docs).where(F.col("reason").isNotNull()).select("doc_id", "list_name", "reason")


def valid_docs(docs: DataFrame) -> DataFrame:
    return classify_docs(docs).where(F.col("reason").isNull()).select("doc_id", "list_name", "repaired_text", "entries")


def denylist_names(docs: DataFrame) -> DataFrame:
    """One row per Supplier entry of a valid document.

    Attribute values are entity-decoded and otherwise kept as written (case
    and spaces).  Entity and ExpenseArea are carried along but never limit
    where a name applies.
    """
    entries = valid_docs(docs).select("doc_id", F.explode("entries").alias("e"))
    return entries.select(
        "doc_id",
        F.col("e")[0].alias("supplier_name"),
        F.col("e")[1].alias("entity"),
        F.col("e")[2].alias("expense_area"),
    )


def from_names(spark: SparkSession, names) -> DataFrame:
    """A denylist (``supplier_name``) of names given directly; None entries stay and match nothing."""
    return spark.createDataFrame([(name,) for name in names], "supplier_name string")


def trimmed_keys(names: DataFrame, col: str = "supplier_name") -> DataFrame:
    """Distinct trimmed keys (``_k``) of the non-NULL names of a list."""
    return names.select(trimmed_key(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()


def squashed_keys(names: DataFrame, col: str = "supplier_name") -> DataFrame:
    """Distinct squashed keys (``_k``) of the non-NULL names of a list."""
    return names.select(squashed_key(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()


def blocked_name_keys(blocked: DataFrame) -> DataFrame:
    """One row per squashed key of the blocked names, with how many entries share it."""
    return (
        blocked.where(F.col("supplier_name").isNotNull())
        .groupBy(squashed_key("supplier_name").alias("squashed_key"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )
