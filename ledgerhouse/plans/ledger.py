"""The clean ledger and the star schema built from the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id, output_root
from ledgerhouse.functions.keys import label
from ledgerhouse.functions.parsing import WITHHELD_TOKEN
from ledgerhouse.operators import cleaning, denylist
from ledgerhouse.operators.star import Star, build_star, text_is_key
from ledgerhouse.schemas import CLEAN_LEDGER_COLUMNS, PAYMENT_ROW_COLUMNS
from ledgerhouse.sources import sinks, tables
from ledgerhouse.sources.scratch import stored

# The payment-row columns the clean ledger needs; the scan reads only these.
LEDGER_INPUT_COLUMNS = [
    "department",
    "entity",
    "date_of_payment",
    "expense_type",
    "expense_area",
    "supplier",
    "transaction_number",
    "amount",
    "source_file",
]


def denylist_inputs(spark: SparkSession, data_dir: str):
    """(names from the valid XML documents, inline blocked names).

    The names are stored, so documents are parsed once and joins know how small the list is.  Spark cannot tell
    that from the documents, and would shuffle all payment lines to join them.
    """
    names = stored(denylist.denylist_names(tables.denylist_docs(spark, data_dir)))
    blocked = tables.blocked_names(spark, data_dir, ["supplier_name"])
    return names, blocked


def ledger_frame(
    spark: SparkSession, data_dir: str, token: str = WITHHELD_TOKEN, extra=(), mask: str = "final"
) -> DataFrame:
    """The clean ledger as a lazy plan over the landed tables.

    ``extra`` names raw payment columns to carry along (such as description);
    ``mask`` picks the withheld-name pass (see ``cleaning.clean_columns``).
    """
    rows = tables.payment_rows(spark, data_dir, LEDGER_INPUT_COLUMNS + list(extra))
    names, blocked = denylist_inputs(spark, data_dir)
    return cleaning.clean_ledger(rows, names, blocked, token, list(extra), mask)


def lines_frame(spark: SparkSession, data_dir: str, mask: str = "final", table: str = tables.PAYMENT_ROWS) -> DataFrame:
    """All lines of ``table`` that are not blank, cleaned, with the denylist that removes them if one does."""
    return cleaning.ledger_lines(tables.read_table(spark, data_dir, table, LEDGER_INPUT_COLUMNS), *denylist_inputs(spark, data_dir), mask=mask)


def kept_rows(spark: SparkSession, data_dir: str, columns=PAYMENT_ROW_COLUMNS) -> DataFrame:
    """Payment rows surviving the blank-line filter and both denylist passes, unchanged."""
    rows = tables.payment_rows(spark, data_dir, columns)
    names, blocked = denylist_inputs(spark, data_dir)
    return cleaning.exclude_squashed(cleaning.exclude_trimmed(cleaning.drop_blank_rows(rows), names), blocked)


def star_frame(spark: SparkSession, data_dir: str) -> Star:
    """The star schema as lazy plans over the landed tables."""
    return build_star(ledger_frame(spark, data_dir))


def spend_star(spark: SparkSession, data_dir: str, source_col: str, by_day: bool = False) -> Star:
    """The star schema over spend already added up by month (or day) and spelling of ``source_col``.

    Sums of spend come out as from the payment lines, but those are scanned
    once, and fact and labels are both read from the small stored totals.
    """
    date = F.col("clean_date") if by_day else F.trunc("clean_date", "month")
    lines = ledger_frame(spark, data_dir).select(date.alias("clean_date"), label(source_col).alias(source_col), "clean_amount")
    totals = stored(lines.groupBy("clean_date", source_col).agg(F.sum("clean_amount").alias("clean_amount")))
    rest = [c for c in CLEAN_LEDGER_COLUMNS if c not in totals.columns]
    return build_star(totals.select("*", *[F.lit(None).cast("string").alias(c) for c in rest]), text_is_key)


def clean_ledger(spark: SparkSession, data_dir: str, token: str = WITHHELD_TOKEN) -> DataFrame:
    """Build the clean ledger and write it as a table; returns the written rows.

    Drops blank lines, removes suppliers on the XML denylists (trimmed match)
    and then on the inline blocked list (squashed match), parses dates and
    amounts, and masks withheld names.
    """
    root = output_root(spark)
    run_id = new_run_id()
    path = sinks.write_snapshot(ledger_frame(spark, data_dir, token), root, "clean_ledger", run_id)
    sinks.commit_snapshots(spark, root, run_id, {"clean_ledger": path})
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the clean ledger, as a chain of common table
# expressions over the landed tables.  Denylist XML is read by a grammar of
# the documented document shape: a <Suppliers> root holding empty elements
# whose attribute values are double-quoted.  Query SQL elsewhere extends it.
CLEAN_LEDGER_CTES = r"""
WITH repaired AS (
    SELECT doc_id, list_name,
        replace(
            replace(replace(replace(replace(
                replace(replace(
                    regexp_replace(xml_text, '&([A-Za-z_:][-A-Za-z0-9._:]*|#[0-9]+|#x[0-9A-Fa-f]+);', chr(57344) || '\1;', 'g'),
                '&', '&amp;'), chr(57344), '&'),
            chr(8211), '-'), chr(8212), '-'), chr(8220), '"'), chr(8221), '"'),
        '''', '&apos;') AS repaired_text
    FROM denylist_docs
),
doc_body AS (
    SELECT doc_id, list_name, repaired_text,
        regexp_replace(repaired_text, '^\s*<\?xml[^>]*\?>', '') AS body
    FROM repaired
),
doc_shape AS (
    SELECT doc_id, list_name, repaired_text, body,
        regexp_full_match(body,
            '\s*<([A-Za-z_:][-A-Za-z0-9._:]*)\s*>(\s*<[A-Za-z_:][-A-Za-z0-9._:]*(\s+[A-Za-z_:][-A-Za-z0-9._:]*\s*=\s*"[^"<&]*(&(amp|apos|quot|lt|gt|#[0-9]+|#x[0-9A-Fa-f]+);[^"<&]*)*")*\s*/>)*\s*</([A-Za-z_:][-A-Za-z0-9._:]*)\s*>\s*'
        ) AND regexp_extract(body, '^\s*<([A-Za-z_:][-A-Za-z0-9._:]*)', 1) = regexp_extract(body, '</([A-Za-z_:][-A-Za-z0-9._:]*)\s*>\s*$', 1)
        AS well_formed,
        regexp_extract(body, '^\s*<([A-Za-z_:][-A-Za-z0-9._:]*)', 1) AS root_name
    FROM doc_body
),
doc_status AS (
    SELECT doc_id, list_name, repaired_text, body,
        CASE WHEN repaired_text IS NULL THEN 'null'
             WHEN NOT well_formed THEN 'malformed'
             WHEN root_name <> 'Suppliers' THEN 'wrong_root' END AS reason
    FROM doc_shape
),
denylist_elements AS (
    SELECT doc_id, unnest(regexp_extract_all(body, '<Supplier(\s[^<>]*)?/>')) AS e
    FROM doc_status WHERE reason IS NULL
),
denylist_entries AS (
    SELECT doc_id,
        CASE WHEN regexp_matches(e, '\sSupplierName\s*=') THEN replace(replace(replace(replace(replace(
            regexp_extract(e, '\sSupplierName\s*=\s*"([^"]*)"', 1),
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS supplier_name,
        CASE WHEN regexp_matches(e, '\sEntity\s*=') THEN replace(replace(replace(replace(replace(
            regexp_extract(e, '\sEntity\s*=\s*"([^"]*)"', 1),
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS entity,
        CASE WHEN regexp_matches(e, '\sExpenseArea\s*=') THEN replace(replace(replace(replace(replace(
            regexp_extract(e, '\sExpenseArea\s*=\s*"([^"]*)"', 1),
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS expense_area
    FROM denylist_elements
),
xml_keys AS (
    SELECT DISTINCT lower(trim(supplier_name, ' ')) AS k FROM denylist_entries WHERE supplier_name IS NOT NULL
),
inline_keys AS (
    SELECT DISTINCT replace(replace(replace(lower(supplier_name), ' ', ''), chr(9), ''), chr(160), '') AS k
    FROM blocked_names WHERE supplier_name IS NOT NULL
),
staged AS (
    SELECT * FROM payment_rows
    WHERE NOT (department IS NULL AND entity IS NULL AND expense_type IS NULL AND supplier IS NULL AND amount IS NULL)
),
after_xml AS (
    SELECT * FROM staged
    WHERE supplier IS NULL OR lower(trim(supplier, ' ')) NOT IN (SELECT k FROM xml_keys)
),
after_inline AS (
    SELECT * FROM after_xml
    WHERE supplier IS NULL
       OR replace(replace(replace(lower(supplier), ' ', ''), chr(9), ''), chr(160), '') NOT IN (SELECT k FROM inline_keys)
),
typed AS (
    SELECT *,
        translate(trim(date_of_payment, ' '), '/.', '--') AS _d,
        replace(replace(replace(amount, '£', ''), ',', ''), '"', '') AS _a
    FROM after_inline
),
clean_ledger AS (
    SELECT source_file, transaction_number, department, entity, date_of_payment, amount, supplier,
        CASE WHEN regexp_full_match(_d, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN CAST(try_strptime(_d, '%d-%m-%Y') AS DATE) END AS clean_date,
        CASE WHEN regexp_full_match(_a, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
             THEN TRY_CAST(trim(_a, ' ') AS DECIMAL(18,2)) END AS clean_amount,
        CASE WHEN lower(rtrim(supplier, ' ')) = 'personal expense, name withheld' THEN 'WITHHELD'
             ELSE supplier END AS clean_supplier,
        expense_type AS clean_expense_type,
        expense_area AS clean_expense_area
    FROM typed
)"""

CLEAN_LEDGER_SQL = CLEAN_LEDGER_CTES + "\nSELECT * FROM clean_ledger"
