"""From raw documents to training tokens.

Each stage takes the documents that its predecessor kept.  ``run`` writes
every stage's result and reads it back, so a stopped run loses one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id, output_root
from ledgerhouse.llm import decontamination, line_dedup, near_dedup, piece_encoding, toxicity
from ledgerhouse.sources import sinks
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    return toxicity.drop_toxic(spark, docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without blocks of lines that earlier documents hold."""
    return line_dedup.drop_repeated_lines(spark, docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_leaked(spark, docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document left."""
    return piece_encoding.encoded(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


def _corpus(spark: SparkSession, docs: DataFrame, stage, data_dir: str) -> DataFrame:
    """The documents that the last stage keeps, with what it makes of them."""
    if stage is encode_pieces:
        # In one pass: a join would move every text and all its pieces between tasks.
        return piece_encoding.encoded(docs, keep=[c for c in docs.columns if c != "doc_id"])
    made = stage(spark, docs, data_dir)
    return docs.drop(*[c for c in made.columns if c != "doc_id"]).join(made, "doc_id")


def _sizes(docs: DataFrame, place: int) -> DataFrame:
    """Documents, words and bytes by source and language after ``place`` stages."""
    text = F.coalesce("text", F.lit(""))
    # Each word becomes one letter and white space goes, by Unicode's rules for it.
    words = F.length(F.regexp_replace(F.regexp_replace(text, r"(?U)\S+", "w"), r"(?U)\s+", ""))
    sums = docs.groupBy("source", "lang").agg(F.count("*").alias("docs"), F.sum(words).alias("words"), F.sum(F.octet_length(text)).alias("bytes"))
    return sums.withColumn("place", F.lit(place))


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every stage took in, kept and removed, by source and language of the ``documents`` table.

    Runs all stages and writes the corpus, texts with their pieces, as table ``corpus``.  A shortened document
    counts as kept, with the text it has left; a NULL text has no words and no bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    sizes = _sizes(docs, 0)
    for place, (_, stage) in enumerate(STAGES, 1):
        if place < len(STAGES):
            docs = stored(stage(spark, docs, data_dir), compression="zstd")
        else:
            root, run_id = f"{output_root(spark)}/corpus", new_run_id()
            path = sinks.write_snapshot(_corpus(spark, docs, stage, data_dir), root, "corpus", run_id, compression="zstd")
            sinks.commit_snapshots(spark, root, run_id, {"corpus": path})
            docs = spark.read.parquet(path)
        sizes = sizes.union(_sizes(docs, place))

    units = ["docs", "words", "bytes"]
    at = lambda unit, place: F.sum(F.when(F.col("place") == place, F.col(unit)).otherwise(0))
    wide = sizes.groupBy("source", "lang").agg(*[at(u, p).alias(f"{u}_{p}") for u in units for p in range(len(STAGES) + 1)])

    def row(step, name):
        figures = [(u, F.col(f"{u}_{step - 1}"), F.col(f"{u}_{step}")) for u in units]
        columns = [c for u, before, after in figures for c in (before.alias(f"{u}_in"), after.alias(f"{u}_kept"), (before - after).alias(f"{u}_removed"))]
        return F.struct(F.lit(step).alias("step"), F.lit(name).alias("stage"), "source", "lang", *columns)

    return wide.select(F.inline(F.array(*[row(step, name) for step, (name, _) in enumerate(STAGES, 1)])))
