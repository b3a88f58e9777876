"""How the ledger came to be: first listings, changed labels and revised months."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import label, squashed_key, text_key, trimmed_key
from ledgerhouse.functions.parsing import parse_amount, parse_payment_date
from ledgerhouse.operators import cleaning, denylist
from ledgerhouse.plans.ledger import CLEAN_LEDGER_CTES, ledger_frame
from ledgerhouse.sources import tables

MONEY_SUM = "decimal(38,2)"


def utc(column: str):
    """A timestamp that shows the UTC clock in the session's time zone, for dates and months."""
    return F.to_utc_timestamp(column, F.current_timezone())


def denylist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first listing of each removed supplier, and how many payment lines its removal took.

    XML documents, reissues included, come before the inline list, as they do
    in the exclusion passes.  Each supplier spelling is counted once before it
    meets the lists, which are reduced to their earliest entry per match key.
    """
    rows = cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir))
    suppliers = rows.where(F.col("supplier").isNotNull()).groupBy(text_key("supplier").alias("text_key")).agg(F.count(F.lit(1)).alias("removed_rows"))

    met = with_first_listings(spark, data_dir, suppliers)
    listing = F.coalesce("xml", "inline")
    return met.where(listing.isNotNull()).select(
        "text_key",
        F.when(F.col("xml").isNotNull(), "xml").otherwise("inline").alias("denylist"),
        listing["id"].alias("listing_id"),
        listing["list_name"].alias("list_name"),
        listing["at"].alias("listed_at"),
        "removed_rows",
    )


def with_first_listings(spark: SparkSession, data_dir: str, suppliers: DataFrame) -> DataFrame:
    """``suppliers`` (by ``text_key``) with the earliest listing (at, id, list_name) on the XML documents, reissues
    included, as ``xml`` and on the inline list as ``inline``; NULL where a supplier is not listed."""
    docs = tables.denylist_docs(spark, data_dir).unionByName(tables.read_table(spark, data_dir, "denylist_reissues"))
    issued = docs.select("doc_id", "list_name", "issued_at")
    names = denylist.denylist_names(docs).join(issued, "doc_id").select(
        trimmed_key("supplier_name").alias("_k"), F.struct(F.col("issued_at").alias("at"), F.col("doc_id").alias("id"), "list_name").alias("listing")
    )
    blocked = tables.blocked_names(spark, data_dir).select(
        squashed_key("supplier_name").alias("_k"),
        F.struct(F.col("listed_at").alias("at"), F.col("entry_id").alias("id"), F.lit(None).cast("string").alias("list_name")).alias("listing"),
    )
    first_xml = names.groupBy("_k").agg(F.min("listing").alias("xml"))
    first_inline = blocked.groupBy("_k").agg(F.min("listing").alias("inline"))
    met = suppliers.withColumn("_k", trimmed_key("text_key")).join(first_xml, "_k", "left").drop("_k")
    return met.withColumn("_k", squashed_key("text_key")).join(first_inline, "_k", "left").drop("_k")


def payments_after_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each publishing body went on paying to suppliers after the day (UTC) they were first denylisted.

    Payments are added up by body, supplier and day before they meet the lists, so a large supplier's lines are not shuffled.
    """
    rows = tables.payment_rows(spark, data_dir, ["entity", "supplier", "date_of_payment", "amount"]).where("supplier IS NOT NULL")
    paid = rows.select(F.trim("entity").alias("entity"), text_key("supplier").alias("text_key"), parse_payment_date("date_of_payment").alias("day"), parse_amount("amount").alias("amount"))
    daily = paid.where("day IS NOT NULL").groupBy("entity", "text_key", "day").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    listed = with_first_listings(spark, data_dir, daily).withColumn("listed_at", F.least("xml.at", "inline.at"))
    late = listed.where(F.col("day") > F.to_date(utc("listed_at")))
    return late.groupBy("entity", "text_key", "listed_at").agg(
        F.sum("n").alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("spend"), F.min("day").alias("first_payment"), F.max("day").alias("last_payment")
    )


def supplier_label_changes(spark: SparkSession, data_dir: str, cutoff: str = "2014-04-01 00:00:00") -> DataFrame:
    """Suppliers whose label differs between the ledger as landed before ``cutoff`` (UTC) and the whole ledger.

    A label is the supplier's smallest spelling, so it changes when a smaller one lands.
    """
    ledger = ledger_frame(spark, data_dir, extra=["landed_at"]).where(F.col("clean_supplier").isNotNull())
    spelled = ledger.groupBy(text_key("clean_supplier").alias("text_key"), label("clean_supplier").alias("name")).agg(
        F.min("landed_at").alias("at"), F.count(F.lit(1)).alias("n")
    )
    before = F.col("at") < F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    labels = spelled.groupBy("text_key").agg(
        F.min(F.when(before, F.col("name"))).alias("old_name"), F.min(F.struct("name", "at")).alias("new"), F.sum("n").alias("payments")
    )
    changed = labels.where(F.col("old_name") != F.col("new.name"))
    return changed.select("text_key", "old_name", F.col("new.name").alias("new_name"), F.col("new.at").alias("arrived_at"), "payments")


def spend_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's spend as it was known at the end of every month in which files landed.

    A file counts from the month it was received until a higher version of it is.
    Files are added up by payment month first; they then enter and leave running totals,
    so a file is never repeated for the snapshots it lasts.
    """
    received = F.trunc(utc("received_at"), "month")
    newer = Window.partitionBy("entity", "period_start").orderBy(F.col("version").desc()).rangeBetween(Window.unboundedPreceding, -1)
    files = tables.feed_files(spark, data_dir).select("file_name", received.alias("comes"), F.min(received).over(newer).alias("goes"))
    files = files.where("goes IS NULL OR goes > comes")

    ledger = ledger_frame(spark, data_dir).where(F.col("clean_date").isNotNull())
    by_file = ledger.groupBy(F.col("source_file").alias("file_name"), F.trunc("clean_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count("clean_amount").alias("priced"), F.coalesce(F.sum("clean_amount"), F.lit(0)).cast(MONEY_SUM).alias("spend")
    )
    moves = F.explode(F.array(F.struct(F.col("comes").alias("snapshot"), F.lit(1).alias("sign")), F.struct(F.col("goes").alias("snapshot"), F.lit(-1).alias("sign"))))
    moved = by_file.join(files, "file_name").select("month", "payments", "priced", "spend", moves.alias("move")).where("move.snapshot IS NOT NULL")
    measures = ["payments", "priced", "spend"]
    steps = moved.groupBy("month", F.col("move.snapshot").alias("snapshot")).agg(*[F.sum(F.col(m) * F.col("move.sign")).alias(m) for m in measures])

    # One row per month and snapshot: both are calendar months.
    snapshots = tables.feed_files(spark, data_dir, ["received_at"]).select(received.alias("snapshot")).distinct()
    every = snapshots.agg(F.array_sort(F.collect_set("snapshot")).alias("snapshots"))
    grid = steps.groupBy("month").agg(F.min("snapshot").alias("first")).join(F.broadcast(every)).select(
        "month", F.explode(F.filter("snapshots", lambda s: s >= F.col("first"))).alias("snapshot")
    )
    so_far = Window.partitionBy("month").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, 0)
    known = grid.join(steps, ["month", "snapshot"], "left").select("month", "snapshot", *[F.sum(m).over(so_far).alias(m) for m in measures])
    spend = F.when(F.col("priced") > 0, F.col("spend")).cast(MONEY_SUM)
    known = known.select("month", "snapshot", "payments", F.when(F.col("payments") > 0, spend).alias("spend"))
    before = F.lag("spend").over(Window.partitionBy("month").orderBy("snapshot"))
    return known.withColumn("revision", (F.col("spend") - before).cast(MONEY_SUM)).where("payments > 0").select(
        F.last_day("snapshot").alias("as_of"), F.year("month").alias("year"), F.month("month").alias("month"), "spend", "payments", "revision"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SUPPLIER_LABEL_CHANGES_SQL = CLEAN_LEDGER_CTES + r""",
landed AS (
    SELECT lower(rtrim(clean_supplier, ' ')) AS text_key, rtrim(clean_supplier, ' ') AS name, f.received_at AS landed_at
    FROM clean_ledger c JOIN feed_files f ON f.file_name = c.source_file WHERE clean_supplier IS NOT NULL
),
labels AS (
    SELECT text_key, min(name) FILTER (WHERE l.landed_at < TIMESTAMPTZ '2014-04-01 00:00:00+00') AS old_name, min(name) AS new_name, count(*) AS payments
    FROM landed l GROUP BY 1
)
SELECT l.text_key, old_name, new_name, (SELECT min(x.landed_at) FROM landed x WHERE x.text_key = l.text_key AND x.name = new_name) AS arrived_at, payments
FROM labels l WHERE old_name <> new_name"""

SPEND_AS_KNOWN_SQL = CLEAN_LEDGER_CTES + r""",
received AS (SELECT *, date_trunc('month', received_at)::DATE AS m FROM feed_files),
snapshots AS (SELECT DISTINCT m AS s FROM received),
used AS (
    SELECT s, r.file_name FROM snapshots JOIN received r ON r.m <= s
    WHERE NOT EXISTS (SELECT 1 FROM received o WHERE o.m <= s AND o.entity = r.entity AND o.period_start = r.period_start AND o.version > r.version)
),
known AS (
    SELECT s, date_trunc('month', clean_date)::DATE AS month, CAST(sum(clean_amount) AS DECIMAL(38,2)) AS spend, count(*) AS payments
    FROM used JOIN clean_ledger c ON c.source_file = used.file_name WHERE clean_date IS NOT NULL GROUP BY 1, 2
),
before AS (SELECT s, lag(s) OVER (ORDER BY s) AS p FROM snapshots)
SELECT last_day(k.s) AS as_of, CAST(year(k.month) AS INTEGER) AS year, CAST(month(k.month) AS INTEGER) AS month, k.spend, k.payments,
    CAST(k.spend - o.spend AS DECIMAL(38,2)) AS revision
FROM known k JOIN before b ON b.s = k.s LEFT JOIN known o ON o.s = b.p AND o.month = k.month"""
