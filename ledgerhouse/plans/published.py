"""From monthly files as published to the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id
from ledgerhouse.functions.keys import text_key
from ledgerhouse.operators import cleaning, denylist
from ledgerhouse.plans.ledger import denylist_inputs
from ledgerhouse.plans.warehouse import build_root, read_ledger, read_star, write_warehouse
from ledgerhouse.schemas import STAGING_COLUMNS
from ledgerhouse.sources import sinks, tables

_RECORD = "source_file string, problem string, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)


def _records(columns):
    """A task function that turns published files into their records; built here so that it travels by value."""

    def read(frames):
        import csv
        import io

        import pandas as pd

        def rows(name, encoding, content):
            if content is None:
                yield [name, "no content", *[None] * len(columns)]
                return
            try:
                text = content.decode("utf-8" if encoding == "utf-8-sig" else encoding).removeprefix("﻿")
            except (UnicodeDecodeError, LookupError):
                yield [name, "cannot be decoded", *[None] * len(columns)]
                return
            csv.field_size_limit(2**31 - 1)  # descriptions may be long; the default ends a file at 131,072 characters
            lines = csv.reader(io.StringIO(text, newline=""))
            header = [h.strip().lower().replace(" ", "_") for h in next(lines, [])]
            places = [header.index(c) if c in header else None for c in columns]
            for fields in lines:
                if fields and len(fields) != len(header):
                    yield [name, "record does not fit the header", *[None] * len(columns)]
                elif fields:
                    yield [name, None, *[fields[p] or None if p is not None else None for p in places]]

        for frame in frames:
            for file in frame.itertuples(index=False):
                some = []
                for row in rows(*file):
                    some.append(row)
                    if len(some) == 20_000:
                        yield pd.DataFrame(some, columns=["source_file", "problem", *columns], dtype=object)
                        some = []
                yield pd.DataFrame(some, columns=["source_file", "problem", *columns], dtype=object)

    return read


def read_published(files: DataFrame) -> DataFrame:
    """Records of published CSV files aligned to the staging columns, with ``source_file`` and ``problem``.

    Each file is decoded in full under its declared encoding and read by its
    own header; names match in any case, with spaces for underscores.  ``problem`` is set
    on the one row that stands for an unreadable file and on records that do not fit the header.
    """
    files = files.select("file_name", "encoding", "content")
    return files.mapInPandas(_records(STAGING_COLUMNS), _RECORD)


def load_published_files(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Build the warehouse from the published CSV files; returns the payments with their labels.

    Writes the staging table, the quarantined files, records and denylist documents,
    the clean ledger, four dimensions and the fact, and commits them together.
    """
    root = root or f"{build_root(spark, data_dir)}/published"
    run_id = new_run_id()
    records = sinks.write_snapshot(read_published(tables.read_table(spark, data_dir, "published_files")), root, "records", run_id)
    read = spark.read.schema(_RECORD).parquet(records)
    invalid = denylist.invalid_docs(tables.denylist_docs(spark, data_dir))
    extra = {
        "quarantine": sinks.write_snapshot(read.where("problem IS NOT NULL").select("source_file", "problem"), root, "quarantine", run_id),
        "staging": sinks.write_snapshot(read.where("problem IS NULL").drop("problem"), root, "staging", run_id),
        "denylist_quarantine": sinks.write_snapshot(invalid, root, "denylist_quarantine", run_id),
    }
    lines = cleaning.ledger_lines(spark.read.parquet(extra["staging"]), *denylist_inputs(spark, data_dir))
    paths = write_warehouse(spark, lines, root, run_id, extra)
    star, ledger = read_star(spark, paths), read_ledger(spark, paths["ledger_lines"])
    for source, dim, name in (
        ("clean_supplier", star.dim_supplier, "supplier_name"),
        ("clean_expense_type", star.dim_expense_type, "expense_type"),
        ("clean_expense_area", star.dim_expense_area, "expense_area"),
    ):
        ledger = ledger.withColumn("_k", text_key(source)).join(dim.select(text_key(name).alias("_k"), name), "_k", "left").drop("_k")
    return ledger.select(
        "source_file",
        "transaction_number",
        "entity",
        F.col("clean_date").alias("full_date"),
        "supplier_name",
        "expense_type",
        "expense_area",
        F.col("clean_amount").alias("amount"),
    )
