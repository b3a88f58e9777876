"""Warehouses that change after they were built equal ones built from scratch."""

import datetime
import tempfile

from pyspark.sql import functions as F

from ledgerhouse.operators import star
from ledgerhouse.plans import upkeep, warehouse
from ledgerhouse.sources import sinks, tables
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def _contents(spark, root):
    """The six tables with labels in place of key values."""
    s = warehouse.latest_star(spark, root)
    ledger = warehouse.read_ledger(spark, sinks.latest_folders(spark, root, "ledger_lines"))
    counts = spark.read.parquet(*sinks.latest_folders(spark, root, "exclusion_counts"))
    tables = {"ledger": ledger, "fact": warehouse.joined_star(s), "dates": s.dim_date, "counts": counts}
    tables |= {t: getattr(s, t).select(name) for t, _, name in star.DIMENSIONS if name}
    return {name: _rows(df) for name, df in tables.items()}


def _keys(spark, root):
    s = warehouse.latest_star(spark, root)
    return {(t, r[1].lower()): r[0] for t, _, name in star.DIMENSIONS if name for r in getattr(s, t).collect()}


def _landed(spark, scratch, name, docs=None):
    """The landed tables of ``name`` with other denylist documents."""
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    for table in ("payment_rows", "blocked_names"):
        tables.read_table(spark, data_dir(name), table).write.parquet(f"{folder}/{table}.parquet")
    docs.write.parquet(f"{folder}/denylist_docs.parquet")
    return folder


def _root(scratch):
    return tempfile.mkdtemp(prefix="warehouse-", dir=scratch)


def test_applied_denylists_equal_a_full_build(spark, scratch):
    name = "odd"
    d, root, whole = data_dir(name), _root(scratch), _root(scratch)
    old, new = tables.denylist_docs(spark, d), tables.read_table(spark, d, "denylist_reissues")
    warehouse.build_warehouse(spark, d, root)
    before, keys = _contents(spark, root), _keys(spark, root)
    record = upkeep.apply_denylist_updates(spark, d, root)
    first = _rows(record)
    warehouse.build_warehouse(spark, _landed(spark, scratch, name, old.unionByName(new)), whole)
    after = _contents(spark, root)
    assert after == _contents(spark, whole) and after["ledger"] != before["ledger"]
    assert sum(r.removed_rows for r in record.collect()) == len(before["ledger"]) - len(after["ledger"])
    assert all(keys[k] == v for k, v in _keys(spark, root).items())
    assert _rows(upkeep.apply_denylist_updates(spark, d, root)) == first and _contents(spark, root) == after


def test_withdrawn_documents_leave_no_trace(spark, scratch):
    d, root = data_dir("odd"), _root(scratch)
    docs = tables.denylist_docs(spark, d)
    warehouse.build_warehouse(spark, d, root)
    built = len(_contents(spark, root)["ledger"])
    back = upkeep.withdraw_denylist_document(spark, d, root).collect()
    record = upkeep._record(spark, root, "withdrawn_denylists", upkeep.WITHDRAWN_SCHEMA).collect()
    earliest = docs.where(F.col("doc_id") == record[0].doc_id)
    assert len(record) == 1 and len(_contents(spark, root)["ledger"]) == built + sum(r.restored_rows for r in back)
    # Withdraw all documents, among them the one above and one that nobody knows.
    every = [-5, *(r.doc_id for r in docs.collect())]
    back += upkeep.withdraw_denylist_document(spark, d, root, every).collect()
    assert sum(r.restored_rows for r in back) > 0 and earliest.count() == 1
    whole = _root(scratch)
    warehouse.build_warehouse(spark, _landed(spark, scratch, "odd", docs.limit(0)), whole)
    assert _contents(spark, root) == _contents(spark, whole)
    assert upkeep.withdraw_denylist_document(spark, d, root, every).count() == 0


def test_names_that_share_a_hash_stay_apart(spark, scratch, monkeypatch):
    d, plain, root = data_dir("sf0.001"), _root(scratch), _root(scratch)
    warehouse.build_warehouse(spark, d, plain)
    built = _contents(spark, plain)
    upkeep.apply_denylist_updates(spark, d, plain)
    updated = _contents(spark, plain)
    monkeypatch.setattr(star, "member_hash", lambda key: F.length(key))
    warehouse.build_warehouse(spark, d, root)
    keys = _keys(spark, root)
    assert _contents(spark, root) == built and len(set(keys.values())) > len({len(k) for _, k in keys})
    upkeep.apply_denylist_updates(spark, d, root)
    assert _contents(spark, root) == updated and all(keys[k] == v for k, v in _keys(spark, root).items())


def test_a_change_writes_only_the_months_it_touches(spark, scratch):
    d, root = data_dir("sf0.001"), _root(scratch)
    warehouse.build_warehouse(spark, d, root)
    ledger = warehouse.read_lines(spark, sinks.latest_folders(spark, root, "ledger_lines")).where("status = 'kept' AND supplier NOT RLIKE '[&<\"]'")
    # The supplier whose payments fall in the fewest months.
    rare = ledger.groupBy(F.lower(F.trim("supplier")).alias("k")).agg(F.collect_set(F.coalesce("month_key", F.lit(0))).alias("m")).orderBy(F.size("m"), "k").first()
    doc = [(1, "made up for the test", datetime.datetime(2020, 1, 1), f'<Suppliers><Supplier SupplierName="{rare.k}"/></Suppliers>')]
    upkeep.apply_denylists(spark, root, spark.createDataFrame(doc, "doc_id long, list_name string, issued_at timestamp, xml_text string"))
    folders = sinks.latest_folders(spark, root, "ledger_lines")
    newest = max(f.split("run=")[1][:30] for f in folders)
    assert sum(newest in f for f in folders) == len(rare.m) < len(folders)
