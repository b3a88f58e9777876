"""Loads that must survive stops and repeats: merges, incremental loads, exports."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerhouse.plans import staging, warehouse
from ledgerhouse.plans.ledger import ledger_frame
from ledgerhouse.schemas import PAYMENT_ROW_COLUMNS
from ledgerhouse.sources import commit_log, sinks, tables
from tests.conftest import data_dir


def _fresh(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def test_merge_in_any_order_and_twice(spark, scratch):
    d = data_dir("odd")
    files = tables.feed_files(spark, d, staging.FILE_COLUMNS)
    rows = tables.payment_rows(spark, d, PAYMENT_ROW_COLUMNS)
    expected = staging.current_lines(rows, files)
    names = [r.file_name for r in files.orderBy(F.desc("received_at")).collect()]
    target = _fresh(scratch, "merge")
    # Newest first, in three merges, then everything again.
    for chunk in [names[:5], names[5:20], names[20:], names]:
        staging.merge_files(spark, target, rows, files.where(F.col("file_name").isin(chunk)))
    got = staging.read_current(spark, target)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    resent = files.where(F.col("version") == 2).count()
    if resent:
        superseded = files.where(F.col("version") == 1).join(
            files.where(F.col("version") == 2).select("entity", "period_start"), ["entity", "period_start"], "left_semi"
        )
        gone = [r.file_name for r in superseded.collect()]
        assert got.where(F.col("source_file").isin(gone)).count() == 0


def test_uncommitted_rows_are_invisible(spark, scratch):
    table = _fresh(scratch, "commits")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    commit_log.append_rows(df, table, "c1")
    commit_log.commit(spark, table, "c1")
    commit_log.append_rows(df, table, "c2")  # a run that stopped before committing
    assert commit_log.read_committed(spark, table).count() == 2


def test_build_warehouse_laws(spark, scratch):
    d = data_dir("odd")
    root = _fresh(scratch, "wh")
    joined = warehouse.build_warehouse(spark, d, root=root)
    clean = ledger_frame(spark, d)
    assert joined.count() == clean.count()
    assert joined.agg(F.sum("amount")).first()[0] == clean.agg(F.sum("clean_amount")).first()[0]
    second = warehouse.build_warehouse(spark, d, root=root)
    assert second.exceptAll(joined).count() == 0 and joined.exceptAll(second).count() == 0
    latest = warehouse.latest_star(spark, root)
    assert latest.fact.count() == clean.count()
    checks = warehouse.star.constraint_checks({t: getattr(latest, t) for t, _, _ in warehouse.star.DIMENSIONS})
    assert checks.count() == 14 and checks.where(F.col("violations") != 0).count() == 0
    # The fact is partitioned by payment month on disk.
    fact_path = sinks.latest_snapshot(spark, root, "fact_invoice")
    assert any(p.startswith("month_key=") for p in os.listdir(fact_path.replace("file:", "")))


def test_csv_export_round_trip_keeps_text(spark, scratch):
    # Supplier names made up for the test: commas, quotes, spaces, line breaks, empty text and NULL.
    rows = [
        (2015, "July", 'A, "quoted" name', Decimal("1.50"), Decimal("1.50"), 1),
        (2015, "July", "  padded  ", None, Decimal("0.00"), 2),
        (2015, "July", "two\nlines", Decimal("-3.00"), None, 3),
        (2015, "July", "", Decimal("4.00"), Decimal("4.00"), 4),
        (2015, "July", None, Decimal("5.00"), Decimal("5.00"), 5),
    ]
    df = spark.createDataFrame(rows, "year int, month_name string, supplier_name string, monthly_spend decimal(38,2), cumulative_spend decimal(38,2), supplier_rank bigint")
    path = os.path.join(_fresh(scratch, "csv"), "out")
    sinks.export_csv(df, path, ["supplier_rank"])
    back = sinks.read_csv(spark, path, df.schema)
    got = {r.supplier_rank: r.supplier_name for r in back.collect()}
    assert got == {1: 'A, "quoted" name', 2: "  padded  ", 3: "two\nlines", 4: "", 5: None}
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "year,month_name,supplier_name,monthly_spend,cumulative_spend,supplier_rank" in text
    assert '"A, ""quoted"" name"' in text and ",1.50," in text


def test_run_monthly_reports_writes_every_output(spark, scratch):
    d = data_dir("sf0.001")
    root = _fresh(scratch, "reports")
    written = {r.output: (r.path, r.rows) for r in warehouse.run_monthly_reports(spark, d, root=root).collect()}
    assert set(written) == {
        "top_suppliers_overall",
        "top_suppliers_monthly",
        "expense_types_above_average",
        "expense_area_rank_movement",
        "supplier_time_hierarchy",
        "expense_types_above_average_json",
        "supplier_time_hierarchy_csv",
    }
    from ledgerhouse.plans import reports

    assert written["top_suppliers_monthly"][1] == reports.top_suppliers_monthly(spark, d).count()
    assert written["supplier_time_hierarchy"][1] == written["supplier_time_hierarchy_csv"][1]
    doc = spark.read.text(written["expense_types_above_average_json"][0]).first()[0]
    assert doc.startswith('{"ExpenseTypesAboveAverage":[')


def _landing(spark, scratch, files, lines):
    """Landed tables made up for the test: files with so many payment lines each, and no denylists."""
    folder = _fresh(scratch, "landing")
    manifest = [(f, f"2017-01-{i + 1:02d} 00:00:00") for i, f in enumerate(files)]
    spark.createDataFrame(manifest, "file_name string, t string").selectExpr("file_name", "timestamp(t) AS received_at").write.parquet(f"{folder}/feed_files.parquet")
    rows = [(f, "Body", "01-01-2017", "ACME", str(n)) for f, n in lines]
    absent = [F.lit(None).cast("string").alias(c) for c in PAYMENT_ROW_COLUMNS if c not in ("source_file", "entity", "date_of_payment", "supplier", "amount")]
    table = spark.createDataFrame(rows, "source_file string, entity string, date_of_payment string, supplier string, amount string")
    table.select("*", *absent).write.parquet(f"{folder}/payment_rows.parquet")
    spark.createDataFrame([], "doc_id long, list_name string, issued_at timestamp, xml_text string").write.parquet(f"{folder}/denylist_docs.parquet")
    spark.createDataFrame([], "supplier_name string").write.parquet(f"{folder}/blocked_names.parquet")
    return folder


def test_an_unreadable_log_is_an_error_and_no_empty_one(spark, scratch, monkeypatch):
    from pyspark.errors import AnalysisException

    def broken(*args, **kwargs):
        raise AnalysisException("storage is down", errorClass="UNABLE_TO_INFER_SCHEMA", messageParameters={"format": "json"})

    monkeypatch.setattr(type(spark.read), "json", broken)
    with pytest.raises(AnalysisException):
        commit_log.commits(spark, _fresh(scratch, "broken"))


def test_constraint_check_reports_planted_keys(spark, scratch):
    d, root = data_dir("sf0.001"), _fresh(scratch, "constraints")
    assert warehouse.warehouse_constraint_check(spark, d, root).where("violations <> 0").count() == 0
    good = sinks.latest_snapshot(spark, root, "dim_supplier")
    dim = spark.read.parquet(good)
    bad = dim.union(dim.limit(1)).union(spark.createDataFrame([(None, "NOBODY")], dim.schema))
    path = sinks.write_snapshot(bad, root, "dim_supplier", "zzz")
    sinks.commit_snapshots(spark, root, "zzz", {"dim_supplier": path})
    found = {(r.column_name, r.check_name): r.violations for r in warehouse.warehouse_constraint_check(spark, d, root).where("violations <> 0").collect()}
    assert found == {("supplier_key", "null_key"): 1, ("supplier_key", "duplicate_key"): 1, ("supplier_name", "duplicate_key"): 1}


def _published(spark, scratch):
    """Published files made up for the test: all four encodings and layouts, and files and records that cannot be used."""
    folder = _fresh(scratch, "published")
    standard = ["Department", "Entity", "Date of Payment", "Expense Type", "Expense Area", "Supplier", "Transaction Number", "Amount", "Description",
                "Supplier Post Code", "Supplier Type", "Contract Number", "Project Code", "Expenditure Type"]
    layouts = [standard, standard[:12], standard[::-1], [h.lower().replace(" ", "_") for h in standard]]
    row = {"Entity": "Body", "Date of Payment": "01-02-2017", "Expense Type": "Café", "Expense Area": "North", "Supplier": 'Ann "A", Ltd', "Transaction Number": "TX1", "Amount": "£1,234.50"}
    low = {k.lower().replace(" ", "_"): v for k, v in row.items()} | {"description": "x" * 200_000}

    def text(header, *more):
        quoted = lambda v: '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n') else v
        return "\r\n".join([",".join(header), ",".join(quoted(low.get(h.lower().replace(" ", "_"), "")) for h in header), *more]) + "\r\n"

    encodings = ["utf-8", "windows-1252", "iso-8859-1", "utf-8-sig"]
    files = [(f"{e}.csv", e, bytearray(text(h).encode(e))) for e, h in zip(encodings, layouts)]
    files += [("none.csv", "utf-8", None), ("wrong.csv", "utf-8", bytearray(text(standard).encode("windows-1252"))), ("cut.csv", "utf-8", bytearray(text(standard, "a,b").encode()))]
    spark.createDataFrame(files, "file_name string, encoding string, content binary").write.parquet(f"{folder}/published_files.parquet")
    spark.createDataFrame([], "doc_id long, list_name string, issued_at timestamp, xml_text string").write.parquet(f"{folder}/denylist_docs.parquet")
    spark.createDataFrame([], "supplier_name string").write.parquet(f"{folder}/blocked_names.parquet")
    return folder


def test_published_files_of_every_layout_and_encoding_load(spark, scratch):
    import datetime

    from ledgerhouse.plans import published

    root = _fresh(scratch, "published-warehouse")
    got = {r.source_file: tuple(r)[1:] for r in published.load_published_files(spark, _published(spark, scratch), root).collect()}
    want = ("TX1", "Body", datetime.date(2017, 2, 1), 'Ann "A", Ltd', "Café", "North", Decimal("1234.50"))
    assert got == dict.fromkeys(["utf-8.csv", "windows-1252.csv", "iso-8859-1.csv", "utf-8-sig.csv", "cut.csv"], want)
    bad = spark.read.parquet(sinks.latest_snapshot(spark, root, "quarantine")).collect()
    assert {tuple(r) for r in bad} == {("none.csv", "no content"), ("wrong.csv", "cannot be decoded"), ("cut.csv", "record does not fit the header")}


def test_period_reports_equal_reports_over_those_lines_alone(spark, scratch):
    from ledgerhouse.operators.star import build_star
    from ledgerhouse.plans import reports

    d, root = data_dir("sf0.001"), _fresh(scratch, "period")
    got = warehouse.reports_for_period(spark, d, root=root)
    inside = ledger_frame(spark, d).where("clean_date BETWEEN DATE'2015-07-01' AND DATE'2015-10-31'")
    alone = build_star(inside)._replace(**{t: getattr(warehouse.latest_star(spark, root), t) for t in ("dim_supplier", "dim_expense_type", "dim_expense_area")})
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    pick = lambda name, *cols: got.where(F.col("report") == name).select(*cols)
    assert rows(pick("top_suppliers_overall", "name", "spend")) == rows(reports.top_suppliers(alone))
    assert rows(pick("expense_types_above_average", "name", "spend")) == rows(reports.types_above_average(alone))
    hierarchy = ["year", "month_name", "name", "spend", "cumulative_spend", "rank_position"]
    assert rows(pick("supplier_time_hierarchy", *hierarchy)) == rows(reports.time_hierarchy(alone))
    moved = reports.area_rank_movement(alone).select("year", "month_name", "expense_area", "monthly_spend", "rank_position", "movement")
    assert rows(pick("expense_area_rank_movement", "year", "month_name", "name", "spend", "rank_position", "movement")) == rows(moved)
    assert len(sinks.latest_snapshot(spark, f"{root}/period_reports", "top_suppliers_monthly")) > 0


def test_denylist_history_takes_the_earliest_valid_listing(spark, scratch):
    import datetime

    from ledgerhouse.plans import history

    # Listings made up for the test.
    folder, at = _landing(spark, scratch, ["a"], [("a", 1), ("a", 2)]), lambda n: datetime.datetime(2020, 1, n)
    xml = '<Suppliers><Supplier SupplierName="{}"/></Suppliers>'
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, list_name string, issued_at timestamp, xml_text string").write.mode("overwrite")
    docs([(1, "late", at(9), xml.format("acme")), (2, "bad", at(1), "<Suppliers>")]).parquet(f"{folder}/denylist_docs.parquet")
    docs([(4, "tie", at(3), xml.format(" ACME")), (3, "first", at(3), xml.format("Acme "))]).parquet(f"{folder}/denylist_reissues.parquet")
    blocked = spark.createDataFrame([(7, "A C M E", at(1))], "entry_id long, supplier_name string, listed_at timestamp")
    blocked.write.mode("overwrite").parquet(f"{folder}/blocked_names.parquet")
    row = history.denylist_history(spark, folder).collect()
    assert [(r.text_key, r.denylist, r.listing_id, r.list_name, r.removed_rows) for r in row] == [("acme", "xml", 3, "first", 2)]
