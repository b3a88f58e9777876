"""Cleaning the staged payment lines into the clean ledger.

The steps are a blank-line filter, two denylist anti-joins and one
projection that types dates and amounts and masks withheld names.  None
shuffles the payment lines while the denylist keys are small enough to
broadcast (see ``operators.sizing``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import squashed_key, text_key, trimmed_key
from ledgerhouse.functions.parsing import (
    WITHHELD_TOKEN,
    is_blank_line,
    mask_withheld,
    mask_withheld_trimmed,
    parse_amount,
    parse_payment_date,
)
from ledgerhouse.operators.denylist import squashed_keys, trimmed_keys
from ledgerhouse.schemas import CLEAN_LEDGER_COLUMNS


def drop_blank_rows(rows: DataFrame) -> DataFrame:
    """Drop lines whose department, entity, expense type, supplier and amount are all NULL."""
    return rows.where(~is_blank_line())


def exclude_trimmed(rows: DataFrame, names: DataFrame, name_col: str = "supplier_name") -> DataFrame:
    """Remove lines whose supplier equals a listed name on the trimmed key.

    NULL suppliers never match and stay; a name listed twice changes nothing.
    """
    keys = trimmed_keys(names, name_col)
    return rows.join(keys, trimmed_key(rows["supplier"]) == keys["_k"], "left_anti")


def exclude_squashed(rows: DataFrame, blocked: DataFrame, name_col: str = "supplier_name") -> DataFrame:
    """Remove lines whose supplier equals a blocked name on the squashed key."""
    keys = squashed_keys(blocked, name_col)
    return rows.join(keys, squashed_key(rows["supplier"]) == keys["_k"], "left_anti")


def flag_exclusions(rows: DataFrame, names: DataFrame, blocked: DataFrame) -> DataFrame:
    """Add ``removed_by``: 'xml' when the trimmed pass removes the line, else
    'inline' when the squashed pass does, else NULL.  Keeps every line."""
    xml = trimmed_keys(names).withColumn("_xml", F.lit(True))
    inline = squashed_keys(blocked).withColumnRenamed("_k", "_s").withColumn("_inline", F.lit(True))
    flagged = rows.join(xml, trimmed_key(rows["supplier"]) == xml["_k"], "left").join(
        inline, squashed_key(rows["supplier"]) == inline["_s"], "left"
    )
    removed_by = F.when(F.col("_xml"), F.lit("xml")).when(F.col("_inline"), F.lit("inline"))
    return flagged.withColumn("removed_by", removed_by).drop("_k", "_xml", "_s", "_inline")


def clean_columns(rows: DataFrame, token: str = WITHHELD_TOKEN, extra=(), mask: str = "final") -> DataFrame:
    """Project staged lines onto the clean ledger columns (plus ``extra`` raw columns).

    ``mask='final'`` masks the withheld-name marker ignoring trailing spaces
    only (a leading space keeps the name); ``mask='trimmed'`` ignores spaces
    at both ends.
    """
    masked = {"final": mask_withheld, "trimmed": mask_withheld_trimmed}[mask]("supplier", token)
    return rows.select(
        "source_file",
        "transaction_number",
        "department",
        "entity",
        "date_of_payment",
        "amount",
        "supplier",
        parse_payment_date("date_of_payment").alias("clean_date"),
        parse_amount("amount").alias("clean_amount"),
        masked.alias("clean_supplier"),
        F.col("expense_type").alias("clean_expense_type"),
        F.col("expense_area").alias("clean_expense_area"),
        *extra,
    ).select(*CLEAN_LEDGER_COLUMNS, *extra)


def clean_ledger(
    rows: DataFrame, names: DataFrame, blocked: DataFrame, token: str = WITHHELD_TOKEN, extra=(), mask: str = "final"
) -> DataFrame:
    """Blank lines out, both denylist passes, then typing and masking."""
    kept = exclude_squashed(exclude_trimmed(drop_blank_rows(rows), names), blocked)
    return clean_columns(kept, token, extra, mask)


def ledger_lines(rows: DataFrame, names: DataFrame, blocked: DataFrame, token: str = WITHHELD_TOKEN, mask: str = "final") -> DataFrame:
    """Every line that is not blank in clean ledger columns, with ``status``: 'kept', or the denylist
    that removes it, 'xml' or 'inline'.  The lines kept are the clean ledger."""
    flagged = flag_exclusions(drop_blank_rows(rows), names, blocked)
    return clean_columns(flagged.withColumn("status", F.coalesce("removed_by", F.lit("kept"))), token, ["status"], mask)


def denylist_matches(rows: DataFrame, blocked: DataFrame) -> DataFrame:
    """Pairs of a payment line and a blocked name with equal squashed keys.

    Repeats on either side multiply the pairs, as an inner join does.
    """
    names = blocked.where(F.col("supplier_name").isNotNull()).select(
        F.col("supplier_name").alias("blocked_name"), squashed_key("supplier_name").alias("_k")
    )
    pairs = rows.where(F.col("supplier").isNotNull()).join(names, squashed_key(rows["supplier"]) == names["_k"])
    return pairs.select("supplier", "blocked_name")


def suppliers_in_list(rows: DataFrame, blocked: DataFrame) -> DataFrame:
    """Text keys of payment suppliers that a blocked name shares, with line counts."""
    keys = blocked.select(text_key("supplier_name").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    listed = rows.join(keys, text_key(rows["supplier"]) == keys["_k"], "left_semi")
    return listed.groupBy(text_key("supplier").alias("text_key")).agg(F.count(F.lit(1)).alias("rows"))
