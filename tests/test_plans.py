"""Plan shapes that keep the jobs cheap at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerhouse.plans import dashboard, reports
from ledgerhouse.plans.ledger import star_frame
from ledgerhouse.sources import tables
from tests.conftest import data_dir


def _executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_top_limits_each_month_before_the_shuffle(spark):
    df = reports.top_suppliers_monthly(spark, data_dir("sf0.001"))
    plan = _executed(df)
    assert "WindowGroupLimit" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    df = dashboard.spend_overview(spark, data_dir("sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", _executed(df))
    lines = [s for s in schemas if "supplier:string" in s]
    assert lines
    for schema in lines:
        assert "description" not in schema and "supplier_post_code" not in schema


def test_date_parse_is_not_repeated_per_key(spark):
    """The parsed date feeds the date and month keys through one reference."""
    df = reports.monthly_supplier_spend(star_frame(spark, data_dir("sf0.001")))
    plan = _executed(df)
    assert plan.count("try_to_date") <= 3


def test_above_average_statistics_need_no_subquery(spark):
    df = reports.expense_types_above_average(spark, data_dir("sf0.001"))
    plan = _executed(df.select(F.col("expense_type")))
    assert "Subquery" not in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.top_suppliers_overall,
        reports.top_suppliers_monthly,
        reports.expense_types_above_average,
        reports.expense_types_above_average_period,
        reports.expense_area_rank_movement,
        reports.supplier_time_hierarchy,
        dashboard.monthly_spend_by_supplier,
        dashboard.expense_type_breakdown,
        dashboard.credit_notes_by_supplier,
        dashboard.supplier_activity,
    ],
)
def test_payment_lines_are_scanned_once(spark, monkeypatch, job):
    scans, read = [], tables.payment_rows
    monkeypatch.setattr(tables, "payment_rows", lambda *a: scans.append(a) or read(*a))
    plan = _executed(job(spark, data_dir("sf0.001"))).split("== Initial Plan ==")[0]
    assert len(scans) == 1
    # Adaptive execution shows its final plan first; a total joined to its own parts reuses their shuffle.
    assert len(re.findall(r"Scan parquet[^\n]*date_of_payment|Scan parquet[^\n]*supplier#[^\n]*amount#", plan)) <= 1
