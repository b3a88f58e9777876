"""Building the star schema warehouse, checking it and reporting from it."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id, output_root
from ledgerhouse.operators import denylist, star
from ledgerhouse.operators.star import Star
from ledgerhouse.plans import reports
from ledgerhouse.plans.ledger import CLEAN_LEDGER_CTES, ledger_frame, lines_frame
from ledgerhouse.schemas import CLEAN_LEDGER_COLUMNS
from ledgerhouse.sources import sinks, tables

FACT_SCHEMA = (
    "source_file string, transaction_number string, supplier_key bigint, date_key int, "
    "expense_type_key bigint, expense_area_key bigint, amount decimal(18,2), month_key int"
)

LINES_SCHEMA = (
    ", ".join(f"{c} " + {"clean_date": "date", "clean_amount": "decimal(18,2)"}.get(c, "string") for c in CLEAN_LEDGER_COLUMNS) + ", status string, month_key int"
)
NUMBERS_SCHEMA = "kind string, text_key string, number bigint"

WAREHOUSE_TABLES = ["ledger_lines", "dim_date", "dim_supplier", "dim_expense_type", "dim_expense_area", "fact_invoice"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment dates observed in the clean ledger, with their calendar attributes."""
    return star.dim_date(ledger_frame(spark, data_dir))


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member per supplier text key, with a surrogate key."""
    return star.dim_supplier(ledger_frame(spark, data_dir))


def dim_expense_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member per expense type text key, with a surrogate key."""
    return star.dim_expense_type(ledger_frame(spark, data_dir))


def dim_expense_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member per expense area text key, with a surrogate key."""
    return star.dim_expense_area(ledger_frame(spark, data_dir))


def read_lines(spark: SparkSession, folders) -> DataFrame:
    """Stored payment lines, removed ones included; see ``cleaning.ledger_lines``."""
    return sinks.read_folders(spark, folders, LINES_SCHEMA, "month_key")


def read_ledger(spark: SparkSession, folders) -> DataFrame:
    """The stored clean ledger."""
    return read_lines(spark, folders).where("status = 'kept'").select(*CLEAN_LEDGER_COLUMNS)


def _by_month(df: DataFrame) -> DataFrame:
    """Rows gathered by month, so that a month gets few files; Spark splits months too large for one."""
    return df.hint("rebalance", "month_key")


def _exclusion_counts(lines: DataFrame) -> DataFrame:
    by = lambda status: F.count_if(F.col("status") == status)
    return lines.agg(F.count("*").alias("input_rows"), by("xml").alias("removed_trimmed"), by("inline").alias("removed_squashed"), by("kept").alias("kept_rows"))


def write_warehouse(spark: SparkSession, lines: DataFrame, root: str, run_id: str, extra: dict = None, months: list = None) -> dict:
    """Write the ledger's lines, four dimensions and the fact, and commit them with the ``extra`` snapshots.

    ``lines`` are those of ``cleaning.ledger_lines``.  They are written first, removed ones included, and everything else
    is made from what was written, so the landed tables are scanned once.  Lines, fact and partial sums are partitioned by
    payment month; the dimensions come from the partial sums.

    With ``months``, ``lines`` replace those months of the latest build and no other month is read or written.
    Members that are still in use keep their keys.
    """
    from concurrent.futures import ThreadPoolExecutor

    def placed(table, df, schema, partition_by, run=run_id):
        """The table's folders after the run, those of months that stay and those written now, and the folder written."""
        path = sinks.write_snapshot(df, root, table, run, partition_by)
        if months is None:
            return [path], path
        stay = sinks.partition_folders(spark, sinks.latest_folders(spark, root, table), schema, "month_key")
        new = sinks.partition_folders(spark, [path], schema, "month_key")
        return sorted([f for m, f in stay.items() if m not in months] + list(new.values())) or [path], path

    def write_fact(numbered, run):
        return placed("fact_invoice", star.fact_invoice(ledger, numbered=numbered), FACT_SCHEMA, ["month_key"], run)[0]

    paths = dict(extra or {})
    with_month = lines.withColumn("month_key", star.month_key(F.col("clean_date")))
    paths["ledger_lines"], new_lines = placed("ledger_lines", _by_month(with_month), LINES_SCHEMA, ["month_key"])
    ledger, known, held = read_ledger(spark, new_lines), {}, None
    if months is not None:
        known = member_numbers(spark, root)
        held = sinks.read_folders(spark, sinks.latest_folders(spark, root, "ledger_totals"), star.TOTALS_SCHEMA, "month_key")
    counts = _exclusion_counts(read_lines(spark, paths["ledger_lines"]))
    # Jobs that don't need each other's results run side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        fact = pool.submit(write_fact, known, run_id)
        writes = {"exclusion_counts": pool.submit(sinks.write_snapshot, counts, root, "exclusion_counts", run_id)}
        paths["ledger_totals"], _ = placed("ledger_totals", _by_month(star.monthly_totals(ledger)), star.TOTALS_SCHEMA, ["month_key"])
        totals = sinks.read_folders(spark, paths["ledger_totals"], star.TOTALS_SCHEMA, "month_key")
        numbered = star.numbered_members(totals, known, held)
        rows = [(t, k, n) for t, some in numbered.items() for k, n in some.items()]
        small = star.dimensions_of_totals(totals, numbered=numbered) | {"member_numbers": spark.createDataFrame(rows, NUMBERS_SCHEMA).coalesce(1)}
        writes |= {t: pool.submit(sinks.write_snapshot, df, root, t, run_id) for t, df in small.items()}
        paths |= {t: write.result() for t, write in writes.items()} | {"fact_invoice": fact.result()}
    if numbered != known:
        # New members share a hash, which happens once in many builds: the fact needs their numbers.
        paths["fact_invoice"] = write_fact(numbered, f"{run_id}-numbered")
    sinks.commit_snapshots(spark, root, run_id, paths)
    return paths


def member_numbers(spark: SparkSession, root: str) -> dict:
    """The numbers of members whose hashes collide, as ``star.numbered_members`` gave them to the latest build."""
    known = {}
    for folder in sinks.latest_folders(spark, root, "member_numbers"):
        for row in spark.read.schema(NUMBERS_SCHEMA).parquet(folder).collect():
            known.setdefault(row["kind"], {})[row["text_key"]] = row["number"]
    return known


def read_star(spark: SparkSession, paths: dict) -> Star:
    fact = sinks.read_folders(spark, paths["fact_invoice"], FACT_SCHEMA, "month_key")
    dims = [spark.read.parquet(paths[t]) for t, _, _ in star.DIMENSIONS]
    return Star(fact, *dims)


def build_root(spark: SparkSession, data_dir: str) -> str:
    """Where the builds from one landing source go."""
    return f"{output_root(spark)}/warehouse/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def latest_star(spark: SparkSession, root: str) -> Star:
    """The star schema of the latest committed build under ``root``."""
    paths = {t: sinks.latest_folders(spark, root, t) for t in WAREHOUSE_TABLES}
    missing = [t for t, p in paths.items() if not p]
    if missing:
        raise FileNotFoundError(f"no committed build of {missing} under {root}")
    return read_star(spark, {t: p[0] if t.startswith("dim_") else p for t, p in paths.items()})


def stored_star(spark: SparkSession, data_dir: str, root: str = None) -> Star:
    """The latest committed build; the warehouse is built first if there is none yet."""
    root = root or build_root(spark, data_dir)
    if sinks.latest_snapshot(spark, root, "fact_invoice") is None:
        build_warehouse(spark, data_dir, root)
    return latest_star(spark, root)


def joined_star(s: Star) -> DataFrame:
    """Fact rows with dimension labels; a NULL key gives a NULL label."""
    return (
        s.fact.join(s.dim_date.select("date_key", "full_date"), "date_key", "left")
        .join(s.dim_supplier, "supplier_key", "left")
        .join(s.dim_expense_type, "expense_type_key", "left")
        .join(s.dim_expense_area, "expense_area_key", "left")
        .select("source_file", "transaction_number", "full_date", "supplier_name", "expense_type", "expense_area", "amount")
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, root: str = None, on_bad_xml: str = "skip", mask: str = "final"
) -> DataFrame:
    """Build the payments star schema and write all six tables.

    Steps: quarantine unusable denylist documents (written beside the
    build), drop blank lines, apply both denylist passes, clean, mask, then
    write the clean ledger, four dimensions and the fact partitioned by
    payment month.  Removed lines are stored beside the ledger with the pass
    that removed them, and their counts recorded.  Each run is a new committed snapshot, replacing earlier
    output for every reader.  Returns the fact joined back to its dimensions.

    ``on_bad_xml='raise'`` stops the build when a document is unusable;
    the default reports it and carries on without its names.  ``mask``
    picks the withheld-name pass ('final' or 'trimmed').
    """
    root = root or build_root(spark, data_dir)
    run_id = new_run_id()
    classified = denylist.classify_docs(tables.denylist_docs(spark, data_dir))
    quarantine = classified.where(F.col("reason").isNotNull()).select("doc_id", "list_name", "reason")
    q_path = sinks.write_snapshot(quarantine, root, "denylist_quarantine", run_id)
    if on_bad_xml == "raise" and spark.read.parquet(q_path).limit(1).count():
        raise ValueError(f"unusable denylist documents, see {q_path}")
    paths = write_warehouse(spark, lines_frame(spark, data_dir, mask), root, run_id, {"denylist_quarantine": q_path})
    return joined_star(read_star(spark, paths))


def fact_invoice(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Load the payment fact together with its dimensions; returns the written fact."""
    root = root or build_root(spark, data_dir)
    paths = write_warehouse(spark, lines_frame(spark, data_dir), root, new_run_id())
    return read_star(spark, paths).fact


def warehouse_constraint_check(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """NULL and repeated keys and names in the dimensions of the latest build."""
    s = stored_star(spark, data_dir, root)
    return star.constraint_checks({t: getattr(s, t) for t, _, _ in star.DIMENSIONS})


def run_monthly_reports(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Build the warehouse, run the four report procedures over it and write
    their result sets and the JSON and CSV exports.

    Returns one row per written output: its name, path and row count.
    """
    root = root or build_root(spark, data_dir)
    run_id = new_run_id()
    paths = write_warehouse(spark, lines_frame(spark, data_dir), root, run_id)
    s = read_star(spark, paths)
    outputs = {
        "top_suppliers_overall": reports.top_suppliers(s),
        "top_suppliers_monthly": reports.top_suppliers_by_month(s),
        "expense_types_above_average": reports.types_above_average(s),
        "expense_area_rank_movement": reports.area_rank_movement(s),
        "supplier_time_hierarchy": reports.time_hierarchy(s),
    }
    written = []
    for name, df in outputs.items():
        p = sinks.write_snapshot(df, f"{root}/reports", name, run_id)
        written.append((name, p, spark.read.parquet(p).count()))
    json_path = f"{root}/exports/expense_types_above_average/run={run_id}"
    sinks.export_json_document(reports.json_document(reports.types_above_average(s)), json_path)
    written.append(("expense_types_above_average_json", json_path, 1))
    csv_path = f"{root}/exports/supplier_time_hierarchy/run={run_id}"
    sinks.export_csv(reports.time_hierarchy(s), csv_path, reports.TIME_HIERARCHY_ORDER)
    written.append(("supplier_time_hierarchy_csv", csv_path, spark.read.options(**sinks.CSV_READ_OPTIONS).csv(csv_path).count()))
    return spark.createDataFrame(written, "output string, path string, rows bigint")


def reports_for_period(spark: SparkSession, data_dir: str, start: str = "2015-07-01", end: str = "2015-10-31", root: str = None) -> DataFrame:
    """The five spend reports over payments dated from ``start`` to ``end``, in one table.

    Reads the warehouse that exists and writes each report's result set beside
    it.  Earlier months play no part: previous ranks and cumulative spend begin with the period.
    """
    root = root or build_root(spark, data_dir)
    s, run_id = stored_star(spark, data_dir, root), new_run_id()
    results = spend_reports(s, start=start, end=end)
    paths = {name: sinks.write_snapshot(df, f"{root}/period_reports", name, run_id) for name, df in results.items()}
    sinks.commit_snapshots(spark, f"{root}/period_reports", run_id, paths)
    return reports_together({name: spark.read.schema(results[name].schema).parquet(path) for name, path in paths.items()})


def spend_reports(s: Star, **period) -> dict:
    """The five spend reports by name, with ``name`` and ``spend`` for their own column names."""
    return {
        "top_suppliers_overall": reports.top_suppliers(s, **period).withColumnsRenamed({"supplier_name": "name", "total_spend": "spend"}),
        "top_suppliers_monthly": reports.top_suppliers_by_month(s, **period).withColumnsRenamed({"supplier_name": "name", "monthly_spend": "spend"}),
        "expense_types_above_average": reports.types_above_average(s, **period).withColumnsRenamed({"expense_type": "name", "two_month_spend": "spend"}),
        "expense_area_rank_movement": reports.area_rank_movement(s, **period).withColumnsRenamed({"expense_area": "name", "monthly_spend": "spend"}),
        "supplier_time_hierarchy": reports.time_hierarchy(s, **period).withColumnsRenamed(
            {"supplier_name": "name", "monthly_spend": "spend", "supplier_rank": "rank_position"}
        ),
    }


def reports_together(results: dict) -> DataFrame:
    """The rows of all reports with the columns of ``REPORT_COLUMNS``, NULL where a report lacks one."""
    whole = None
    for name, df in results.items():
        part = df.select(F.lit(name).alias("report"), *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in REPORT_COLUMNS.items()])
        whole = part if whole is None else whole.unionByName(part)
    return whole


REPORT_COLUMNS = {
    "year": "int",
    "month_name": "string",
    "name": "string",
    "spend": "decimal(38,2)",
    "rank_position": "bigint",
    "movement": "string",
    "cumulative_spend": "decimal(38,2)",
}


# ---------------------------------------------------------------- reference SQL (DuckDB)

BUILD_WAREHOUSE_SQL = reports._LABELLED_CTES + r"""
SELECT c.source_file, c.transaction_number, c.clean_date AS full_date, s.supplier_name, t.expense_type, a.expense_area,
    c.clean_amount AS amount
FROM clean_ledger c
LEFT JOIN supplier_labels s ON lower(rtrim(c.clean_supplier, ' ')) = s.tk
LEFT JOIN type_labels t ON lower(rtrim(c.clean_expense_type, ' ')) = t.tk
LEFT JOIN area_labels a ON lower(rtrim(c.clean_expense_area, ' ')) = a.tk"""

DIM_DATE_SQL = CLEAN_LEDGER_CTES + r"""
SELECT DISTINCT CAST(year(clean_date) * 10000 + month(clean_date) * 100 + day(clean_date) AS INTEGER) AS date_key,
    clean_date AS full_date, CAST(day(clean_date) AS INTEGER) AS day, CAST(month(clean_date) AS INTEGER) AS month,
    monthname(clean_date) AS month_name, CAST(quarter(clean_date) AS INTEGER) AS quarter, CAST(year(clean_date) AS INTEGER) AS year
FROM clean_ledger WHERE clean_date IS NOT NULL"""

# The surrogate keys are open values, so this states the checks on the
# members' text keys, which a correct build maps one-to-one onto keys.
WAREHOUSE_CONSTRAINT_CHECK_SQL = CLEAN_LEDGER_CTES + r""",
members AS (
    SELECT 'dim_supplier' AS t, lower(rtrim(clean_supplier, ' ')) AS k FROM clean_ledger WHERE clean_supplier IS NOT NULL
    UNION SELECT 'dim_expense_type', lower(rtrim(clean_expense_type, ' ')) FROM clean_ledger WHERE clean_expense_type IS NOT NULL
    UNION SELECT 'dim_expense_area', lower(rtrim(clean_expense_area, ' ')) FROM clean_ledger WHERE clean_expense_area IS NOT NULL
    UNION SELECT 'dim_date', CAST(clean_date AS VARCHAR) FROM clean_ledger WHERE clean_date IS NOT NULL
),
cols AS (
    SELECT * FROM (VALUES ('dim_date', 'date_key', 1), ('dim_supplier', 'supplier_key', 2), ('dim_supplier', 'supplier_name', 3),
        ('dim_expense_type', 'expense_type_key', 4), ('dim_expense_type', 'expense_type', 5),
        ('dim_expense_area', 'expense_area_key', 6), ('dim_expense_area', 'expense_area', 7)) AS v(table_name, column_name, o)
),
checks AS (SELECT * FROM (VALUES ('null_key'), ('duplicate_key')) AS c(check_name))
SELECT c.table_name, c.column_name, k.check_name,
    CAST((SELECT count(*) - count(DISTINCT m.k) FROM members m WHERE m.t = c.table_name AND k.check_name = 'duplicate_key')
         + (SELECT count(*) FROM members m WHERE m.t = c.table_name AND m.k IS NULL AND k.check_name = 'null_key') AS BIGINT) AS violations
FROM cols c, checks k"""
