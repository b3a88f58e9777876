"""Data-quality audits over the landed files and payment lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import squashed_key, text_key
from ledgerhouse.functions.parsing import is_blank_line, parse_amount, parse_payment_date
from ledgerhouse.operators import cleaning
from ledgerhouse.operators.star import member_labels
from ledgerhouse.plans.ledger import CLEAN_LEDGER_CTES, denylist_inputs, ledger_frame
from ledgerhouse.schemas import NINE_COLUMNS, PAYMENT_ROW_COLUMNS, STAGING_COLUMNS, STAGING_WIDTHS
from ledgerhouse.sources import tables
from ledgerhouse.sources.csv_files import SHORT_LAYOUT_COLUMNS

MONEY_SUM = "decimal(38,2)"


def _rows():
    return F.count(F.lit(1))


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment dates that do not convert, with their line counts (NULL included)."""
    rows = cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir, STAGING_COLUMNS))
    bad = rows.where(parse_payment_date("date_of_payment").isNull())
    return bad.groupBy("date_of_payment").agg(_rows().alias("rows"))


def unparsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw amounts that do not convert, with their line counts (NULL included)."""
    rows = cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir, STAGING_COLUMNS))
    bad = rows.where(parse_amount("amount").isNull())
    return bad.groupBy("amount").agg(_rows().alias("rows"))


def blank_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-nine-NULL lines before the blank-line removal, lines it drops, and all-nine-NULL lines after."""
    rows = tables.payment_rows(spark, data_dir, STAGING_COLUMNS)
    nine = is_blank_line(NINE_COLUMNS)
    blank = is_blank_line()
    return rows.agg(
        F.count_if(nine).alias("all_nine_null"),
        F.count_if(blank).alias("dropped_blank"),
        F.count_if(nine & ~blank).alias("remaining_all_nine_null"),
    )


def excluded_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines in, lines removed by each denylist pass, and lines kept."""
    rows = cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir, STAGING_COLUMNS))
    names, blocked = denylist_inputs(spark, data_dir)
    flagged = cleaning.flag_exclusions(rows.select("supplier"), names, blocked)
    by = F.col("removed_by")
    return flagged.agg(
        _rows().alias("input_rows"),
        F.count_if(by == "xml").alias("removed_trimmed"),
        F.count_if(by == "inline").alias("removed_squashed"),
        F.count_if(by.isNull()).alias("kept_rows"),
    )


def denylisted_spend_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per removed supplier (text key): lines and money the two passes removed, and which pass."""
    rows = cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir, STAGING_COLUMNS))
    names, blocked = denylist_inputs(spark, data_dir)
    removed = cleaning.flag_exclusions(rows.select("supplier", "amount"), names, blocked).where(
        F.col("removed_by").isNotNull()
    )
    per = removed.groupBy(text_key("supplier").alias("text_key")).agg(
        _rows().alias("removed_rows"),
        F.sum(parse_amount("amount")).cast(MONEY_SUM).alias("removed_spend"),
        F.count_if(F.col("removed_by") == "xml").alias("_x"),
        F.count_if(F.col("removed_by") == "inline").alias("_i"),
    )
    by = F.when(F.col("_i") == 0, "xml").when(F.col("_x") == 0, "inline").otherwise("both")
    return per.select("text_key", "removed_rows", "removed_spend", by.alias("removed_by"))


def staging_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging column with a declared width: values over it and the longest value."""
    cols = [c for c, _ in STAGING_WIDTHS]
    rows = tables.payment_rows(spark, data_dir, cols)
    aggs = []
    for c, w in STAGING_WIDTHS:
        aggs += [F.count_if(F.char_length(c) > w).alias(f"o_{c}"), F.max(F.char_length(c)).alias(f"m_{c}")]
    wide = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(w).alias("width"),
                F.col(f"o_{c}").cast("bigint").alias("over_width"),
                F.col(f"m_{c}").cast("int").alias("max_length"),
            )
            for c, w in STAGING_WIDTHS
        ]
    )
    return wide.select(F.inline(entries))


def late_file_rows(files: DataFrame, days: int = 60) -> DataFrame:
    """Files whose landing came more than ``days`` days of 24 hours after their month end."""
    # Month end in microseconds since the epoch: 00:00 UTC of the next month's first day.
    end_micros = F.unix_date(F.add_months("period_start", 1)).cast("bigint") * F.lit(86_400_000_000)
    micros = F.unix_micros("received_at") - end_micros
    late = files.withColumn("_us", micros).where(F.col("_us") > F.lit(days * 86_400_000_000))
    days_late = F.floor(F.col("_us") / F.lit(86_400_000_000)).cast("int")
    return late.select("file_name", "entity", "period_start", "received_at", days_late.alias("days_late"))


def late_files(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Monthly files that landed more than 60 days after their reporting month ended."""
    files = tables.feed_files(spark, data_dir, ["file_name", "entity", "period_start", "received_at"])
    return late_file_rows(files, days)


def late_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, lines dated before or after the month the file reports."""
    rows = tables.payment_rows(spark, data_dir, ["source_file", "date_of_payment"])
    files = tables.feed_files(spark, data_dir, ["file_name", "period_start"])
    # A file holds few dates, so lines are counted before any date is parsed or matched with the manifest.
    counted = rows.groupBy("source_file", "date_of_payment").agg(F.count("*").alias("n"))
    dated = counted.select("source_file", "n", parse_payment_date("date_of_payment").alias("d")).where(F.col("d").isNotNull())
    # The manifest holds one small row per file; Spark broadcasts it when its size allows.
    joined = dated.join(files, dated["source_file"] == files["file_name"])
    start = F.col("period_start")
    early = F.col("d") < start
    later = F.col("d") >= F.add_months(start, 1)
    months_early = (F.year(start) * 12 + F.month(start)) - (F.year("d") * 12 + F.month("d"))
    per = joined.groupBy("source_file").agg(
        F.sum(F.when(early, F.col("n")).otherwise(0)).alias("earlier_rows"),
        F.sum(F.when(later, F.col("n")).otherwise(0)).alias("later_rows"),
        F.max(F.when(early, months_early)).cast("int").alias("max_months_early"),
    )
    return per.where((F.col("earlier_rows") > 0) | (F.col("later_rows") > 0))


def file_row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against landed line counts per file."""
    files = tables.feed_files(spark, data_dir, ["file_name", "declared_rows"])
    landed = tables.payment_rows(spark, data_dir, ["source_file"]).groupBy("source_file").agg(_rows().alias("landed_rows"))
    joined = files.join(landed, files["file_name"] == landed["source_file"], "left")
    n = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name", "declared_rows", n.alias("landed_rows"), (n - F.col("declared_rows")).alias("difference")
    )


def classify_headers(files: DataFrame) -> DataFrame:
    """Header layout of each file ('full', 'short', 'reordered', 'unknown') and
    whether its name count matches the declared column count."""
    names = F.transform(F.split("header_line", ",", -1), lambda n: F.replace(F.lower(F.trim(n)), F.lit(" "), F.lit("_")))
    full = F.array(*[F.lit(c) for c in STAGING_COLUMNS])
    short = F.array(*[F.lit(c) for c in SHORT_LAYOUT_COLUMNS])
    layout = (
        F.when(F.col("_n") == full, "full")
        .when(F.col("_n") == short, "short")
        .when((F.size("_n") == len(STAGING_COLUMNS)) & (F.array_sort("_n") == F.array_sort(full)), "reordered")
        .otherwise("unknown")
    )
    return files.withColumn("_n", names).select(
        "file_name", layout.alias("layout"), (F.size("_n") == F.col("column_count")).alias("matches_count")
    )


def header_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file's header layout and flag unknown ones."""
    return classify_headers(tables.feed_files(spark, data_dir, ["file_name", "header_line", "column_count"]))


def duplicate_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical payment lines (all 16 columns) holding more than one line.

    Two passes keep the shuffle small: first only (file, 64-bit hash of the
    line) pairs are counted, with map-side combining; then only lines whose
    hash repeats within their file are shuffled with all their columns and
    grouped exactly, so a hash collision can never merge different lines.
    """
    rows = tables.payment_rows(spark, data_dir, PAYMENT_ROW_COLUMNS)
    line_hash = F.xxhash64(*[F.col(c) for c in PAYMENT_ROW_COLUMNS], *[F.col(c).isNull() for c in PAYMENT_ROW_COLUMNS])
    hashed = rows.withColumn("_h", line_hash)
    repeated = hashed.groupBy("source_file", "_h").agg(_rows().alias("_n")).where(F.col("_n") > 1).drop("_n")
    candidates = hashed.join(repeated, ["source_file", "_h"], "left_semi").drop("_h")
    groups = candidates.groupBy(*PAYMENT_ROW_COLUMNS).agg(_rows().alias("copies")).where(F.col("copies") > 1)
    return groups.select("source_file", "transaction_number", "supplier", "amount", "copies")


def duplicate_payment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same supplier, day and positive amount under at least two transaction numbers."""
    ledger = ledger_frame(spark, data_dir).where(
        F.col("clean_supplier").isNotNull()
        & F.col("clean_date").isNotNull()
        & F.col("transaction_number").isNotNull()
        & (F.col("clean_amount") > 0)
    )
    keyed = ledger.withColumn("_tk", text_key("clean_supplier"))
    per = keyed.groupBy("_tk", "clean_date", "clean_amount").agg(
        F.count_distinct("transaction_number").alias("transactions"),
        F.count_distinct("source_file").alias("files"),
    )
    flagged = per.where(F.col("transactions") >= 2)
    # Labels come from every ledger line of the supplier, as in the supplier dimension.
    labels = member_labels(ledger_frame(spark, data_dir), "clean_supplier", "supplier_name")
    return flagged.join(labels, "_tk").select("supplier_name", "clean_date", "clean_amount", "transactions", "files")


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each re-sent file against the first version: lines kept, dropped, added and the amount change."""
    files = tables.feed_files(spark, data_dir, ["file_name", "entity", "period_start", "version"])
    v2 = files.where(F.col("version") == 2).alias("n")
    v1 = files.where(F.col("version") == 1).alias("o")
    pairs = v2.join(v1, (F.col("n.entity") == F.col("o.entity")) & (F.col("n.period_start") == F.col("o.period_start")), "left").select(
        F.col("n.file_name").alias("file_name"), F.col("o.file_name").alias("previous_file")
    )
    # Only the lines of re-sent months are compared: the files of the pairs
    # (a manifest, one row per file) filter the lines before any shuffle.
    involved = pairs.select(F.col("file_name").alias("source_file")).unionByName(
        pairs.where(F.col("previous_file").isNotNull()).select(F.col("previous_file").alias("source_file"))
    )
    rows = tables.payment_rows(spark, data_dir, STAGING_COLUMNS + ["source_file"]).join(involved, "source_file", "left_semi")
    # Lines of each file as a multiset: one row per distinct line with its count.
    lines = rows.groupBy("source_file", *STAGING_COLUMNS).agg(_rows().alias("_c"))
    new_lines = pairs.join(lines, pairs["file_name"] == lines["source_file"]).select(
        "file_name", *STAGING_COLUMNS, F.col("_c").alias("_new")
    ).alias("nl")
    old_lines = (
        pairs.where(F.col("previous_file").isNotNull())
        .join(lines, pairs["previous_file"] == lines["source_file"])
        .select("file_name", *STAGING_COLUMNS, F.col("_c").alias("_old"))
        .alias("ol")
    )
    keys = ["file_name"] + STAGING_COLUMNS
    cond = [F.col(f"nl.{k}").eqNullSafe(F.col(f"ol.{k}")) for k in keys]
    both = new_lines.join(old_lines, cond, "full_outer").select(
        F.coalesce(F.col("nl.file_name"), F.col("ol.file_name")).alias("file_name"),
        F.coalesce(F.col("nl.amount"), F.col("ol.amount")).alias("amount"),
        F.coalesce(F.col("_new"), F.lit(0)).alias("_new"),
        F.coalesce(F.col("_old"), F.lit(0)).alias("_old"),
    )
    amt = F.coalesce(parse_amount("amount"), F.lit(0))
    per = both.groupBy("file_name").agg(
        F.sum(F.least("_new", "_old")).alias("common_lines"),
        F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).alias("removed_lines"),
        F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).alias("added_lines"),
        F.sum(amt * (F.col("_new") - F.col("_old"))).cast(MONEY_SUM).alias("amount_delta"),
    )
    out = pairs.join(per, "file_name", "left")
    return out.select(
        "file_name",
        "previous_file",
        F.coalesce("common_lines", F.lit(0)).cast("bigint").alias("common_lines"),
        F.coalesce("removed_lines", F.lit(0)).cast("bigint").alias("removed_lines"),
        F.coalesce("added_lines", F.lit(0)).cast("bigint").alias("added_lines"),
        F.coalesce("amount_delta", F.lit(0)).cast(MONEY_SUM).alias("amount_delta"),
    )


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squashed keys written in at least two exact spellings."""
    rows = tables.payment_rows(spark, data_dir, ["supplier"]).where(F.col("supplier").isNotNull())
    spellings = rows.groupBy(squashed_key("supplier").alias("squashed_key"), "supplier").agg(_rows().alias("_r"))
    per = spellings.groupBy("squashed_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_r").alias("rows"), F.min("supplier").alias("example")
    )
    return per.where(F.col("spellings") >= 2)


def supplier_squashed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw supplier spelling with its squashed key."""
    rows = tables.payment_rows(spark, data_dir, ["supplier"]).where(F.col("supplier").isNotNull())
    return rows.select("supplier").distinct().select("supplier", squashed_key("supplier").alias("squashed_key"))


def remaining_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw suppliers left after both denylist passes, with line counts, in name order."""
    ledger = ledger_frame(spark, data_dir).where(F.col("supplier").isNotNull())
    per = ledger.groupBy(text_key("supplier").alias("_tk")).agg(_rows().alias("rows"))
    named = per.join(member_labels(ledger, "supplier", "supplier"), "_tk")
    return named.select("supplier", "rows").orderBy("supplier")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NOT_BLANK = "NOT (department IS NULL AND entity IS NULL AND expense_type IS NULL AND supplier IS NULL AND amount IS NULL)"
_DATE_SQL = (
    "CASE WHEN regexp_full_match(translate(trim(date_of_payment, ' '), '/.', '--'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
    "THEN CAST(try_strptime(translate(trim(date_of_payment, ' '), '/.', '--'), '%d-%m-%Y') AS DATE) END"
)
_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(replace(replace(replace(amount, '£', ''), ',', ''), '\"', ''), ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+) *') "
    "THEN TRY_CAST(trim(replace(replace(replace(amount, '£', ''), ',', ''), '\"', ''), ' ') AS DECIMAL(18,2)) END"
)

UNPARSED_DATES_SQL = f"""
SELECT date_of_payment, count(*) AS rows FROM payment_rows
WHERE {_NOT_BLANK} AND ({_DATE_SQL}) IS NULL GROUP BY date_of_payment"""

UNPARSED_AMOUNTS_SQL = f"""
SELECT amount, count(*) AS rows FROM payment_rows
WHERE {_NOT_BLANK} AND ({_AMOUNT_SQL}) IS NULL GROUP BY amount"""

BLANK_ROW_COUNT_SQL = """
SELECT count(*) FILTER (WHERE department IS NULL AND entity IS NULL AND date_of_payment IS NULL AND expense_type IS NULL
        AND expense_area IS NULL AND supplier IS NULL AND transaction_number IS NULL AND amount IS NULL AND description IS NULL) AS all_nine_null,
    count(*) FILTER (WHERE department IS NULL AND entity IS NULL AND expense_type IS NULL AND supplier IS NULL AND amount IS NULL) AS dropped_blank,
    CAST(0 AS BIGINT) AS remaining_all_nine_null
FROM payment_rows"""

EXCLUDED_ROW_COUNTS_SQL = CLEAN_LEDGER_CTES + """
SELECT (SELECT count(*) FROM staged) AS input_rows,
    (SELECT count(*) FROM staged) - (SELECT count(*) FROM after_xml) AS removed_trimmed,
    (SELECT count(*) FROM after_xml) - (SELECT count(*) FROM after_inline) AS removed_squashed,
    (SELECT count(*) FROM after_inline) AS kept_rows"""

DENYLISTED_SPEND_BY_SUPPLIER_SQL = CLEAN_LEDGER_CTES + f""",
removed AS (
    SELECT supplier, amount, 'xml' AS pass FROM staged WHERE lower(trim(supplier, ' ')) IN (SELECT k FROM xml_keys)
    UNION ALL
    SELECT supplier, amount, 'inline' FROM after_xml
    WHERE replace(replace(replace(lower(supplier), ' ', ''), chr(9), ''), chr(160), '') IN (SELECT k FROM inline_keys)
)
SELECT lower(rtrim(supplier, ' ')) AS text_key, count(*) AS removed_rows,
    CAST(sum({_AMOUNT_SQL}) AS DECIMAL(38,2)) AS removed_spend,
    CASE WHEN count(*) FILTER (WHERE pass = 'inline') = 0 THEN 'xml'
         WHEN count(*) FILTER (WHERE pass = 'xml') = 0 THEN 'inline' ELSE 'both' END AS removed_by
FROM removed GROUP BY 1"""

STAGING_WIDTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {w} AS width, count(*) FILTER (WHERE length({c}) > {w}) AS over_width, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM payment_rows"
    for c, w in STAGING_WIDTHS
)

LATE_FILES_SQL = """
SELECT file_name, entity, period_start, received_at,
    CAST(floor((epoch_us(received_at) - epoch_us(CAST(period_start + INTERVAL 1 MONTH AS DATE))) / 86400000000) AS INTEGER) AS days_late
FROM feed_files
WHERE epoch_us(received_at) - epoch_us(CAST(period_start + INTERVAL 1 MONTH AS DATE)) > 60 * 86400000000"""

LATE_PAYMENT_ROWS_SQL = f"""
WITH dated AS (
    SELECT p.source_file, {_DATE_SQL} AS d, f.period_start
    FROM payment_rows p JOIN feed_files f ON p.source_file = f.file_name
)
SELECT source_file,
    count(*) FILTER (WHERE d < period_start) AS earlier_rows,
    count(*) FILTER (WHERE d >= period_start + INTERVAL 1 MONTH) AS later_rows,
    CAST(max(CASE WHEN d < period_start THEN (year(period_start) * 12 + month(period_start)) - (year(d) * 12 + month(d)) END) AS INTEGER) AS max_months_early
FROM dated WHERE d IS NOT NULL GROUP BY source_file
HAVING count(*) FILTER (WHERE d < period_start) > 0 OR count(*) FILTER (WHERE d >= period_start + INTERVAL 1 MONTH) > 0"""

FILE_ROW_COUNT_RECONCILIATION_SQL = """
SELECT f.file_name, f.declared_rows, coalesce(l.n, 0) AS landed_rows, coalesce(l.n, 0) - f.declared_rows AS difference
FROM feed_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM payment_rows GROUP BY 1) l ON l.source_file = f.file_name"""

HEADER_LAYOUT_CHECK_SQL = """
WITH names AS (
    SELECT file_name, column_count,
        list_transform(string_split(header_line, ','), lambda n: replace(lower(trim(n, ' ')), ' ', '_')) AS n
    FROM feed_files
)
SELECT file_name,
    CASE WHEN n = ['department', 'entity', 'date_of_payment', 'expense_type', 'expense_area', 'supplier', 'transaction_number', 'amount', 'description', 'supplier_post_code', 'supplier_type', 'contract_number', 'project_code', 'expenditure_type'] THEN 'full'
         WHEN n = ['department', 'entity', 'date_of_payment', 'expense_type', 'expense_area', 'supplier', 'transaction_number', 'amount', 'description', 'supplier_post_code', 'supplier_type', 'contract_number'] THEN 'short'
         WHEN len(n) = 14 AND list_sort(n) = list_sort(['department', 'entity', 'date_of_payment', 'expense_type', 'expense_area', 'supplier', 'transaction_number', 'amount', 'description', 'supplier_post_code', 'supplier_type', 'contract_number', 'project_code', 'expenditure_type']) THEN 'reordered'
         ELSE 'unknown' END AS layout,
    len(n) = column_count AS matches_count
FROM names"""

DUPLICATE_PAYMENT_ROWS_SQL = """
SELECT source_file, transaction_number, supplier, amount, count(*) AS copies
FROM payment_rows
GROUP BY department, entity, date_of_payment, expense_type, expense_area, supplier, transaction_number, amount,
    description, supplier_post_code, supplier_type, contract_number, project_code, expenditure_type, source_file, landed_at
HAVING count(*) > 1"""

DUPLICATE_PAYMENT_CANDIDATES_SQL = CLEAN_LEDGER_CTES + """,
labels AS (SELECT lower(rtrim(clean_supplier, ' ')) AS tk, min(rtrim(clean_supplier, ' ')) AS supplier_name
           FROM clean_ledger WHERE clean_supplier IS NOT NULL GROUP BY 1)
SELECT l.supplier_name, c.clean_date, c.clean_amount,
    count(DISTINCT c.transaction_number) AS transactions, count(DISTINCT c.source_file) AS files
FROM clean_ledger c JOIN labels l ON lower(rtrim(c.clean_supplier, ' ')) = l.tk
WHERE c.clean_date IS NOT NULL AND c.transaction_number IS NOT NULL AND c.clean_amount > 0
GROUP BY l.supplier_name, c.clean_date, c.clean_amount
HAVING count(DISTINCT c.transaction_number) >= 2"""

SUPPLIER_NAME_VARIANTS_SQL = """
WITH s AS (
    SELECT replace(replace(replace(lower(supplier), ' ', ''), chr(9), ''), chr(160), '') AS squashed_key, supplier, count(*) AS r
    FROM payment_rows WHERE supplier IS NOT NULL GROUP BY 1, 2
)
SELECT squashed_key, count(*) AS spellings, sum(r) AS rows, min(supplier) AS example
FROM s GROUP BY squashed_key HAVING count(*) >= 2"""

SUPPLIER_SQUASHED_KEYS_SQL = """
SELECT DISTINCT supplier, replace(replace(replace(lower(supplier), ' ', ''), chr(9), ''), chr(160), '') AS squashed_key
FROM payment_rows WHERE supplier IS NOT NULL"""

REMAINING_SUPPLIERS_SQL = CLEAN_LEDGER_CTES + """
SELECT min(rtrim(supplier, ' ')) AS supplier, count(*) AS rows
FROM clean_ledger WHERE supplier IS NOT NULL GROUP BY lower(rtrim(supplier, ' ')) ORDER BY supplier"""

RESENT_FILE_CHANGES_SQL = f"""
WITH pairs AS (
    SELECT n.file_name, o.file_name AS previous_file FROM feed_files n
    LEFT JOIN feed_files o ON o.entity = n.entity AND o.period_start = n.period_start AND o.version = 1
    WHERE n.version = 2
),
lines AS (
    SELECT source_file, department, entity, date_of_payment, expense_type, expense_area, supplier, transaction_number,
        amount, description, supplier_post_code, supplier_type, contract_number, project_code, expenditure_type, count(*) AS c
    FROM payment_rows GROUP BY ALL
),
new_l AS (SELECT p.file_name, l.* EXCLUDE (source_file, c), l.c AS c_new FROM pairs p JOIN lines l ON l.source_file = p.file_name),
old_l AS (SELECT p.file_name, l.* EXCLUDE (source_file, c), l.c AS c_old FROM pairs p JOIN lines l ON l.source_file = p.previous_file),
both_l AS (
    SELECT coalesce(n.file_name, o.file_name) AS file_name, coalesce(n.amount, o.amount) AS amount,
        coalesce(c_new, 0) AS c_new, coalesce(c_old, 0) AS c_old
    FROM new_l n FULL OUTER JOIN old_l o ON n.file_name = o.file_name
        AND n.department IS NOT DISTINCT FROM o.department AND n.entity IS NOT DISTINCT FROM o.entity
        AND n.date_of_payment IS NOT DISTINCT FROM o.date_of_payment AND n.expense_type IS NOT DISTINCT FROM o.expense_type
        AND n.expense_area IS NOT DISTINCT FROM o.expense_area AND n.supplier IS NOT DISTINCT FROM o.supplier
        AND n.transaction_number IS NOT DISTINCT FROM o.transaction_number AND n.amount IS NOT DISTINCT FROM o.amount
        AND n.description IS NOT DISTINCT FROM o.description AND n.supplier_post_code IS NOT DISTINCT FROM o.supplier_post_code
        AND n.supplier_type IS NOT DISTINCT FROM o.supplier_type AND n.contract_number IS NOT DISTINCT FROM o.contract_number
        AND n.project_code IS NOT DISTINCT FROM o.project_code AND n.expenditure_type IS NOT DISTINCT FROM o.expenditure_type
),
per AS (
    SELECT file_name, sum(least(c_new, c_old)) AS common_lines, sum(greatest(c_old - c_new, 0)) AS removed_lines,
        sum(greatest(c_new - c_old, 0)) AS added_lines,
        sum(coalesce({_AMOUNT_SQL}, 0) * (c_new - c_old)) AS amount_delta
    FROM both_l GROUP BY file_name
)
SELECT p.file_name, p.previous_file, CAST(coalesce(common_lines, 0) AS BIGINT) AS common_lines,
    CAST(coalesce(removed_lines, 0) AS BIGINT) AS removed_lines, CAST(coalesce(added_lines, 0) AS BIGINT) AS added_lines,
    CAST(coalesce(amount_delta, 0) AS DECIMAL(38,2)) AS amount_delta
FROM pairs p LEFT JOIN per USING (file_name)"""
