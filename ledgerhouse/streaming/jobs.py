"""The streaming jobs.

Inputs are landing folders that receive Parquet files of payment lines (or
of feed-file manifest rows) as they arrive; files are taken oldest first,
``BATCH_BYTES`` at a time or, where the caller says so, ``files_per_batch``.
A micro-batch costs seconds whatever it holds, so their number follows the
volume that landed and not the number of files.  Denylists are read once from the landed
tables as fixed inputs.  Each job runs until every landed file is processed
(``availableNow``), so a scheduler can start it as often as it likes; a
long-running deployment would use a processing-time trigger instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhouse.config import checkpoint_dir
from ledgerhouse.functions.keys import label, text_key
from ledgerhouse.functions.parsing import WITHHELD_TOKEN, is_blank_line, parse_amount, parse_payment_date
from ledgerhouse.operators import cleaning, denylist
from ledgerhouse.plans.audits import late_file_rows
from ledgerhouse.plans.ledger import denylist_inputs
from ledgerhouse.schemas import PAYMENT_ROWS_SCHEMA
from ledgerhouse.sources import sinks, tables
from ledgerhouse.streaming import changelog

#: Bytes of landed files in a micro-batch: enough to keep a cluster busy for longer than it takes to start one.
BATCH_BYTES = 128 << 20

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("header_line", T.StringType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def fixed_denylists(spark: SparkSession, data_dir: str):
    """The denylist inputs, computed once and checkpointed, so micro-batches
    join against two small stored tables instead of re-parsing XML."""
    checkpoint_dir(spark)
    names, blocked = denylist_inputs(spark, data_dir)
    return names.checkpoint(), blocked.checkpoint()


def _landed(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = None) -> DataFrame:
    """The files of a landing folder as a stream, taken by volume unless a number of files is given."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).option("recursiveFileLookup", "true").parquet(landing_dir)


def landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int = None) -> DataFrame:
    return _landed(spark, landing_dir, PAYMENT_ROWS_SCHEMA, files_per_batch)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, out: str, checkpoint: str):
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )


def _changelog_sink(df: DataFrame, out: str, checkpoint: str):
    return (
        df.writeStream.foreachBatch(changelog.batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def quarantine_denylists(spark: SparkSession, data_dir: str, out_dir: str, run_id: str) -> None:
    """Write the unusable denylist documents apart; they add no names."""
    bad = denylist.invalid_docs(tables.denylist_docs(spark, data_dir))
    sinks.write_snapshot(bad, out_dir, "denylist_quarantine", run_id)


def ingest_ledger(
    spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str, files_per_batch: int = None, token: str = WITHHELD_TOKEN
) -> DataFrame:
    """Clean and filter landed lines as in the batch clean ledger; append them to ``out_dir/ledger``."""
    from ledgerhouse.config import new_run_id

    quarantine_denylists(spark, data_dir, out_dir, new_run_id())
    names, blocked = fixed_denylists(spark, data_dir)
    cleaned = cleaning.clean_ledger(landed_lines(spark, landing_dir, files_per_batch), names, blocked, token)
    _run(_file_sink(cleaned, f"{out_dir}/ledger", f"{out_dir}/_checkpoints/ledger"))
    return spark.read.parquet(f"{out_dir}/ledger")


def monthly_supplier_spend(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str, files_per_batch: int = None) -> DataFrame:
    """Monthly spend per supplier, revised whenever a late line arrives.

    State is kept per (year, month, supplier text key), undated lines
    included so that the supplier label is the smallest spelling over all
    the supplier's lines, as in the supplier dimension.
    """
    names, blocked = fixed_denylists(spark, data_dir)
    ledger = cleaning.clean_ledger(landed_lines(spark, landing_dir, files_per_batch), names, blocked)
    keyed = ledger.where(F.col("clean_supplier").isNotNull()).select(
        F.year("clean_date").alias("year"),
        F.month("clean_date").alias("month"),
        text_key("clean_supplier").alias("_tk"),
        label("clean_supplier").alias("_lb"),
        "clean_amount",
    )
    state = keyed.groupBy("year", "month", "_tk").agg(
        F.sum("clean_amount").alias("monthly_spend"), F.count(F.lit(1)).alias("payments"), F.min("_lb").alias("_lb")
    )
    out = f"{out_dir}/monthly_supplier_spend"
    _run(_changelog_sink(state, out, f"{out_dir}/_checkpoints/monthly_supplier_spend"))
    rows = changelog.current(spark, out, ["year", "month", "_tk"])
    labels = rows.groupBy("_tk").agg(F.min("_lb").alias("supplier_name"))
    dated = rows.where(F.col("year").isNotNull()).join(labels, "_tk")
    return dated.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "supplier_name",
        F.col("monthly_spend").cast("decimal(38,2)").alias("monthly_spend"),
        F.col("payments").cast("bigint").alias("payments"),
    )


def denylist_alerts(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str, files_per_batch: int = None) -> DataFrame:
    """One alert per landed line to a denylisted supplier: 'xml' pass first, else 'inline'."""
    names, blocked = fixed_denylists(spark, data_dir)
    lines = cleaning.drop_blank_rows(landed_lines(spark, landing_dir, files_per_batch))
    flagged = cleaning.flag_exclusions(lines, names, blocked).where(F.col("removed_by").isNotNull())
    alerts = flagged.select("source_file", "transaction_number", "supplier", F.col("removed_by").alias("denylist"))
    _run(_file_sink(alerts, f"{out_dir}/denylist_alerts", f"{out_dir}/_checkpoints/denylist_alerts"))
    return spark.read.parquet(f"{out_dir}/denylist_alerts")


def file_quality(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = None) -> DataFrame:
    """Per file as its lines land: lines, blank lines, unparsed dates and amounts."""
    lines = landed_lines(spark, landing_dir, files_per_batch)
    blank = is_blank_line()
    state = lines.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & parse_payment_date("date_of_payment").isNull()).alias("bad_dates"),
        F.count_if(~blank & parse_amount("amount").isNull()).alias("bad_amounts"),
    )
    out = f"{out_dir}/file_quality"
    _run(_changelog_sink(state, out, f"{out_dir}/_checkpoints/file_quality"))
    return changelog.current(spark, out, ["source_file"]).select(
        "source_file", "landed_at", *[F.col(c).cast("bigint").alias(c) for c in ["lines", "blank_lines", "bad_dates", "bad_amounts"]]
    )


def spend_overview(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str, files_per_batch: int = None) -> DataFrame:
    """Headline totals kept current: spend, payments and an exact supplier count.

    State is one row per supplier text key (NULL for lines without a
    supplier), so the distinct count is exact and the state grows with the
    supplier list, not with the lines.
    """
    names, blocked = fixed_denylists(spark, data_dir)
    ledger = cleaning.clean_ledger(landed_lines(spark, landing_dir, files_per_batch), names, blocked)
    state = ledger.groupBy(text_key("clean_supplier").alias("_tk")).agg(
        F.sum("clean_amount").alias("spend"), F.count(F.lit(1)).alias("payments")
    )
    out = f"{out_dir}/spend_overview"
    _run(_changelog_sink(state, out, f"{out_dir}/_checkpoints/spend_overview"))
    rows = changelog.current(spark, out, ["_tk"])
    return rows.agg(
        F.sum("spend").cast("decimal(38,2)").alias("total_spend"),
        F.coalesce(F.sum("payments"), F.lit(0)).cast("bigint").alias("payments"),
        F.count("_tk").alias("suppliers"),
    )


def late_file_alerts(spark: SparkSession, landing_dir: str, out_dir: str, days: int = 60, files_per_batch: int = None) -> DataFrame:
    """An alert as each monthly file lands more than ``days`` days after its month ended."""
    alerts = late_file_rows(_landed(spark, landing_dir, FEED_FILES_SCHEMA, files_per_batch), days)
    _run(_file_sink(alerts, f"{out_dir}/late_file_alerts", f"{out_dir}/_checkpoints/late_file_alerts"))
    return spark.read.parquet(f"{out_dir}/late_file_alerts")
