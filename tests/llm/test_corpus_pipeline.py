from pyspark.sql import functions as F

import corpus_pipeline
from ledgerhouse.config import output_root
from ledgerhouse.llm import decontamination, near_dedup
from ledgerhouse.sources import sinks
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table
from tests.conftest import data_dir


def test_every_stage_works_on_what_the_one_before_kept(spark):
    d = data_dir("sf0.001")
    docs = read_table(spark, d, "documents")
    before = {r.doc_id: r.text for r in docs.collect()}
    names = []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, d))
        names.append(name)
        if name != "piece_encoding":
            assert docs.columns == columns
            after = {r.doc_id: r.text for r in docs.collect()}
            assert set(after) <= set(before)
            if name != "line_dedup":
                assert all(before[i] == text for i, text in after.items())
            before = after
        if name == "near_dedup":
            assert near_dedup.near_duplicates(docs).where("NOT kept").count() == 0
        if name == "decontamination":
            assert decontamination.drop_leaked(spark, docs, read_table(spark, d, "benchmark", ["item_id", "text"])).count() == len(before)
    assert names == ["toxicity", "line_dedup", "near_dedup", "decontamination", "piece_encoding"]
    assert docs.count() == len(before) > 100


def test_documents_are_dropped_where_they_are_read(spark):
    d = data_dir("sf0.001")
    docs = read_table(spark, d, "documents")
    for stage in (corpus_pipeline.remove_toxic, corpus_pipeline.remove_benchmark_leaks):
        plan = stage(spark, docs, d)._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" in plan and "Join" not in plan and "Exchange" not in plan


def test_report_writes_texts_with_their_pieces(spark, monkeypatch):
    plans, write = [], sinks.write_snapshot

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args, **options)

    monkeypatch.setattr(sinks, "write_snapshot", noted)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    d = data_dir("sf0.001")
    docs = read_table(spark, d, "documents")
    assert corpus_pipeline.report(spark, d).agg(F.sum("docs_kept")).first()[0] == docs.count()
    assert len(plans) == 1 and "Join" not in plans[0]
    root = f"{output_root(spark)}/corpus"
    corpus = spark.read.parquet(sinks.latest_snapshot(spark, root, "corpus"))
    assert corpus.columns == [*docs.columns, "n_pieces", "pieces", "round_trip"]
    assert corpus.select(*docs.columns).exceptAll(docs).isEmpty()
    alone = corpus_pipeline.encode_pieces(spark, docs, d)
    assert corpus.select(*alone.columns).exceptAll(alone).isEmpty()


def test_report_adds_up(spark, tmp_path, monkeypatch):
    # Texts made up for the test; U+00A0 and U+2003 are white space.
    rows = [(1, "one two\u00a0three", "a", "en"), (2, "  ", "a", "en"), (3, None, None, "de"), (4, "\u00e9t\u00e9\u2003x", None, "de"), (5, "", "b", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    stages = [
        ("shorten", lambda s, docs, d: docs.withColumn("text", F.regexp_replace("text", "^one ", ""))),
        ("drop", lambda s, docs, d: docs.where("doc_id NOT IN (4, 5)")),
        ("encode", lambda s, docs, d: docs.select("doc_id", F.length("text").alias("n_pieces"))),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    df = corpus_pipeline.report(spark, str(tmp_path))
    got = {(r.stage, r.source, r.lang): tuple(r)[4:] for r in df.collect()}
    assert df.columns[:7] == ["step", "stage", "source", "lang", "docs_in", "docs_kept", "docs_removed"] and len(got) == 9
    assert got["shorten", "a", "en"] == (2, 2, 0, 3, 2, 1, 16, 12, 4)
    assert got["drop", None, "de"] == (2, 1, 1, 2, 0, 2, 9, 0, 9)
    assert got["drop", "b", None] == (1, 0, 1, 0, 0, 0, 0, 0, 0)
    assert got["encode", "a", "en"] == (2, 2, 0, 2, 2, 0, 12, 12, 0)
    assert got["encode", "b", None] == (0,) * 9
