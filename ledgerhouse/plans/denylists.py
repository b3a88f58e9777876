"""Jobs over the denylists: repair, validation, extraction and the two exclusion passes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id, output_root
from ledgerhouse.functions.keys import squashed_key
from ledgerhouse.functions.parsing import WITHHELD_TOKEN, mask_withheld, mask_withheld_trimmed, parse_amount
from ledgerhouse.operators import cleaning, denylist
from ledgerhouse.operators.ranking import rank_desc_in_large_groups
from ledgerhouse.operators.similar import within_two_edits
from ledgerhouse.plans.ledger import CLEAN_LEDGER_CTES, denylist_inputs, ledger_frame
from ledgerhouse.schemas import PAYMENT_ROW_COLUMNS
from ledgerhouse.sources import sinks, tables
from ledgerhouse.sources.scratch import stored


def repair_denylist_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with bare '&', dashes, curly quotes and apostrophes repaired."""
    return denylist.repair_docs(tables.denylist_docs(spark, data_dir, ["doc_id", "xml_text"]))


def invalid_denylist_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents unusable even after repair, quarantined apart from the valid ones.

    Both sets are written as tables of this run: the invalid documents with
    their reason, and the valid ones with their repaired text, which is what
    the exclusion passes read.
    """
    root = output_root(spark)
    run_id = new_run_id()
    classified = denylist.classify_docs(tables.denylist_docs(spark, data_dir))
    bad = sinks.write_snapshot(
        classified.where(F.col("reason").isNotNull()).select("doc_id", "list_name", "reason"), root, "denylist_quarantine", run_id
    )
    good = sinks.write_snapshot(
        classified.where(F.col("reason").isNull()).select("doc_id", "list_name", "repaired_text"), root, "denylist_valid", run_id
    )
    sinks.commit_snapshots(spark, root, run_id, {"denylist_quarantine": bad, "denylist_valid": good})
    return spark.read.parquet(bad)


def denylist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier entries of every valid denylist document."""
    return denylist.denylist_names(tables.denylist_docs(spark, data_dir))


def denylist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted entries, repeats included, and distinct trimmed names."""
    names = denylist.denylist_names(tables.denylist_docs(spark, data_dir))
    key = F.lower(F.trim("supplier_name"))
    return names.agg(F.count(F.lit(1)).alias("names"), F.count_distinct(key).alias("distinct_names"))


def denylist_preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first 50 extracted names in code-point order, NULL first."""
    names = denylist.denylist_names(tables.denylist_docs(spark, data_dir))
    return names.select("supplier_name").orderBy(F.col("supplier_name").asc_nulls_first()).limit(n)


def blocked_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inline list's squashed match keys with their entry counts."""
    return denylist.blocked_name_keys(tables.blocked_names(spark, data_dir, ["supplier_name"]))


def exclude_denied_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines (blank lines dropped) minus those whose supplier is on an XML denylist."""
    rows = cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir, PAYMENT_ROW_COLUMNS))
    names, _ = denylist_inputs(spark, data_dir)
    return cleaning.exclude_trimmed(rows, names)


def exclude_denied_squashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines left by the XML pass minus those whose supplier is on the inline blocked list."""
    names, blocked = denylist_inputs(spark, data_dir)
    rows = cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir, PAYMENT_ROW_COLUMNS))
    return cleaning.exclude_squashed(cleaning.exclude_trimmed(rows, names), blocked)


def denylist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers left by the XML pass paired with the blocked names they match."""
    names, blocked = denylist_inputs(spark, data_dir)
    rows = cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir, ["department", "entity", "expense_type", "supplier", "amount"]))
    return cleaning.denylist_matches(cleaning.exclude_trimmed(rows, names), blocked)


def suppliers_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment suppliers (text keys) on the blocked list before anything is removed, with line counts."""
    rows = tables.payment_rows(spark, data_dir, ["supplier"])
    return cleaning.suppliers_in_list(rows, tables.blocked_names(spark, data_dir, ["supplier_name"]))


def _distinct_suppliers(spark, data_dir):
    return tables.payment_rows(spark, data_dir, ["supplier"]).where(F.col("supplier").isNotNull()).distinct()


def mask_withheld_suppliers(spark: SparkSession, data_dir: str, token: str = WITHHELD_TOKEN) -> DataFrame:
    """Each distinct supplier text and its masked form (trailing spaces and case ignored)."""
    return _distinct_suppliers(spark, data_dir).select("supplier", mask_withheld("supplier", token).alias("clean_supplier"))


def mask_withheld_suppliers_trimmed(spark: SparkSession, data_dir: str, token: str = WITHHELD_TOKEN) -> DataFrame:
    """Each distinct supplier text and its masked form (spaces at both ends and case ignored)."""
    return _distinct_suppliers(spark, data_dir).select(
        "supplier", mask_withheld_trimmed("supplier", token).alias("clean_supplier")
    )


#: Suppliers that ``exclude_named_suppliers`` removes unless told otherwise.
NAMED_SUPPLIERS = ["MERIDIAN SHARED SERVICES LTD", "Sulhalros PrintLimited", "PARKORVAL CLEANING LTD", "parkorval cleaning ltd", "NO SUCH SUPPLIER LTD"]


def exclude_named_suppliers(spark: SparkSession, data_dir: str, names=tuple(NAMED_SUPPLIERS), root: str = None) -> DataFrame:
    """Remove payments to the named suppliers from the lines that the XML denylists leave; returns what each name removed.

    Names match as those of the inline list do, so case, spaces and repeats don't matter.  The lines are written once, those left as
    ``named=false`` and those removed as ``named=true``.
    """
    root, run_id = root or f"{output_root(spark)}/without_named", new_run_id()
    listed = denylist.from_names(spark, names)
    rows = cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir, PAYMENT_ROW_COLUMNS))
    flagged = cleaning.flag_exclusions(rows, denylist_inputs(spark, data_dir)[0], listed).where("removed_by IS NULL OR removed_by = 'inline'")
    marked = flagged.withColumn("named", F.col("removed_by").isNotNull()).drop("removed_by")
    path = sinks.write_snapshot(marked, root, "payment_lines", run_id, ["named"])
    sinks.commit_snapshots(spark, root, run_id, {"payment_lines": path})
    removed = spark.read.schema(marked.schema).parquet(path).where("named").groupBy(squashed_key("supplier").alias("squashed_key"))
    counted = removed.agg(F.count("*").alias("n"), F.sum(parse_amount("amount")).cast("decimal(38,2)").alias("removed_spend"))
    asked = listed.where("supplier_name IS NOT NULL").groupBy(squashed_key("supplier_name").alias("squashed_key")).agg(F.min("supplier_name").alias("supplier_name"))
    return asked.join(counted, "squashed_key", "left").select(
        "squashed_key", "supplier_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("removed_rows"), "removed_spend"
    )


def denylist_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers still in the ledger whose squashed keys are within two edits of a denylisted name's."""
    names, blocked = denylist_inputs(spark, data_dir)
    listed = names.select("supplier_name").union(blocked.select("supplier_name")).select(squashed_key("supplier_name").alias("listed_key"))
    suppliers = stored(
        ledger_frame(spark, data_dir)
        .groupBy(squashed_key("supplier").alias("supplier_key"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("clean_amount").cast("decimal(38,2)").alias("spend"))
    )
    near = within_two_edits(suppliers, listed, "supplier_key", "listed_key")
    return near.join(suppliers, "supplier_key").select("supplier_key", "listed_key", "distance", "payments", "spend")


def denylist_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near misses for finance staff to confirm or dismiss, largest spend first, with the spellings that they read.

    Equal spend shares a position.  Spellings are looked up only for suppliers in the queue.
    """
    near = stored(denylist_near_misses(spark, data_dir))
    spelled = lambda df, key: df.where("supplier_name IS NOT NULL").groupBy(squashed_key("supplier_name").alias(key))
    ledger = ledger_frame(spark, data_dir).select(F.col("supplier").alias("supplier_name"))
    queued = near.select("supplier_key").distinct()
    suppliers = spelled(ledger.join(queued, squashed_key("supplier_name") == queued["supplier_key"], "left_semi"), "supplier_key")
    names, blocked = denylist_inputs(spark, data_dir)
    both = names.select("supplier_name", F.lit("xml").alias("list")).union(blocked.select("supplier_name", F.lit("inline")))
    listed = spelled(both, "listed_key").agg(F.min(F.trim("supplier_name")).alias("listed_name"), F.min("list").alias("_a"), F.max("list").alias("_b"))
    ranked = rank_desc_in_large_groups(near.withColumn("queue", F.lit(1)), "queue", "spend", "queue_position")
    named = ranked.join(suppliers.agg(F.min(F.trim("supplier_name")).alias("supplier")), "supplier_key").join(listed, "listed_key")
    return named.select(
        "queue_position",
        "supplier_key",
        "supplier",
        "listed_key",
        "listed_name",
        F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise("both").alias("denylist"),
        "distance",
        "payments",
        "spend",
    ).orderBy("queue_position", "supplier_key", "listed_key")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PAYMENT_COLUMNS = ", ".join(PAYMENT_ROW_COLUMNS)
_SQUASH_SUPPLIER = "replace(replace(replace(lower(supplier), ' ', ''), chr(9), ''), chr(160), '')"

REPAIR_DENYLIST_XML_SQL = CLEAN_LEDGER_CTES + "\nSELECT doc_id, repaired_text FROM repaired"

INVALID_DENYLIST_DOCS_SQL = CLEAN_LEDGER_CTES + "\nSELECT doc_id, list_name, reason FROM doc_status WHERE reason IS NOT NULL"

DENYLIST_NAMES_SQL = CLEAN_LEDGER_CTES + "\nSELECT doc_id, supplier_name, entity, expense_area FROM denylist_entries"

DENYLIST_COUNT_SQL = CLEAN_LEDGER_CTES + """
SELECT count(*) AS names, count(DISTINCT lower(trim(supplier_name, ' '))) AS distinct_names FROM denylist_entries"""

DENYLIST_PREVIEW_SQL = CLEAN_LEDGER_CTES + """
SELECT supplier_name FROM denylist_entries ORDER BY supplier_name NULLS FIRST LIMIT 50"""

BLOCKED_NAME_KEYS_SQL = """
SELECT replace(replace(replace(lower(supplier_name), ' ', ''), chr(9), ''), chr(160), '') AS squashed_key, count(*) AS entries
FROM blocked_names WHERE supplier_name IS NOT NULL GROUP BY 1"""

EXCLUDE_DENIED_TRIMMED_SQL = CLEAN_LEDGER_CTES + f"\nSELECT {_PAYMENT_COLUMNS} FROM after_xml"

EXCLUDE_DENIED_SQUASHED_SQL = CLEAN_LEDGER_CTES + f"\nSELECT {_PAYMENT_COLUMNS} FROM after_inline"

DENYLIST_MATCHES_SQL = CLEAN_LEDGER_CTES + f"""
SELECT a.supplier, b.supplier_name AS blocked_name
FROM after_xml a JOIN blocked_names b
  ON {_SQUASH_SUPPLIER.replace('supplier', 'a.supplier')} = replace(replace(replace(lower(b.supplier_name), ' ', ''), chr(9), ''), chr(160), '')"""

SUPPLIERS_IN_LIST_SQL = """
SELECT lower(rtrim(supplier, ' ')) AS text_key, count(*) AS rows FROM payment_rows
WHERE supplier IS NOT NULL
  AND lower(rtrim(supplier, ' ')) IN (SELECT lower(rtrim(supplier_name, ' ')) FROM blocked_names WHERE supplier_name IS NOT NULL)
GROUP BY 1"""

MASK_WITHHELD_SUPPLIERS_SQL = """
SELECT DISTINCT supplier,
    CASE WHEN lower(rtrim(supplier, ' ')) = 'personal expense, name withheld' THEN 'WITHHELD' ELSE supplier END AS clean_supplier
FROM payment_rows WHERE supplier IS NOT NULL"""

MASK_WITHHELD_SUPPLIERS_TRIMMED_SQL = """
SELECT DISTINCT supplier,
    CASE WHEN lower(trim(supplier, ' ')) = 'personal expense, name withheld' THEN 'WITHHELD' ELSE supplier END AS clean_supplier
FROM payment_rows WHERE supplier IS NOT NULL"""
