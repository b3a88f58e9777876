"""Micro-batches of the streaming jobs."""

import datetime
import os
import tempfile

import pytest

from ledgerhouse.schemas import PAYMENT_ROWS_SCHEMA
from ledgerhouse.sources import tables
from ledgerhouse.streaming import jobs
from tests.conftest import data_dir

FILES = 3
JOBS = {
    "ledger": lambda spark, landing, out: jobs.ingest_ledger(spark, landing, data_dir("sf0.001"), out),
    "file_quality": lambda spark, landing, out: jobs.file_quality(spark, landing, out),
    "monthly_supplier_spend": lambda spark, landing, out: jobs.monthly_supplier_spend(spark, landing, data_dir("sf0.001"), out),
    "spend_overview": lambda spark, landing, out: jobs.spend_overview(spark, landing, data_dir("sf0.001"), out),
    "denylist_alerts": lambda spark, landing, out: jobs.denylist_alerts(spark, landing, data_dir("sf0.001"), out),
    "late_file_alerts": lambda spark, landing, out: jobs.late_file_alerts(spark, landing, out),
}


def _landed_files(spark, folder: str) -> None:
    """Small files as they land, a payment each, the first to a blocked supplier; all other values are made up for the test."""
    at = datetime.datetime(2015, 3, 1)
    values = {"entity": "Testfield", "supplier": "TESTWARE LTD", "amount": "2.50", "date_of_payment": "01-02-2015", "landed_at": at}
    manifest = {"entity": "Testfield", "period_start": at.date().replace(month=1), "version": 1, "received_at": at + datetime.timedelta(days=90)}
    blocked = tables.blocked_names(spark, data_dir("sf0.001")).where("supplier_name IS NOT NULL").first()["supplier_name"]
    for i in range(FILES):
        row = values | {"source_file": f"{i}.csv", "transaction_number": str(i)} | ({} if i else {"supplier": blocked})
        spark.createDataFrame([tuple(row.get(c) for c in PAYMENT_ROWS_SCHEMA.names)], PAYMENT_ROWS_SCHEMA).coalesce(1).write.parquet(f"{folder}/lines/{i}")
        row = manifest | {"file_name": f"{i}.csv"}
        spark.createDataFrame([tuple(row.get(c) for c in jobs.FEED_FILES_SCHEMA.names)], jobs.FEED_FILES_SCHEMA).coalesce(1).write.parquet(f"{folder}/files/{i}")


@pytest.fixture(scope="module")
def landed(spark, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    _landed_files(spark, folder)
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_batches_follow_the_volume_that_landed(spark, scratch, landed, monkeypatch, name):
    landing = f"{landed}/{'files' if name == 'late_file_alerts' else 'lines'}"
    batches, rows = [], []
    for most in (jobs.BATCH_BYTES, 1):
        monkeypatch.setattr(jobs, "BATCH_BYTES", most)
        out = tempfile.mkdtemp(prefix="stream-", dir=scratch)
        rows.append(sorted(map(repr, JOBS[name](spark, landing, out).collect())))
        batches.append(len([f for f in os.listdir(f"{out}/_checkpoints/{name}/offsets") if f.isdigit()]))
    # Many small files make one batch; a limit that no file meets gives each its own.
    assert batches == [1, FILES]
    assert rows[0] == rows[1] and rows[0]
