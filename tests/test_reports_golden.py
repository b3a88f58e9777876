"""The four reports on a 16-line clean ledger made up for the test.

It covers ties, a NULL amount, a refund, an undated line, a supplier leaving
and returning to the top ranks, and a year boundary.  Row order is asserted
where the report fixes it.
"""

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerhouse.operators.star import build_star
from ledgerhouse.plans import reports
from ledgerhouse.schemas import CLEAN_LEDGER_COLUMNS

LEDGER = """\
2015-07-03,Alder,Travel,North,100.00
2015-07-10,Birch,IT,South,80.00
2015-07-15,Cedar,Rent,East,50.00
2015-07-20,Dune,Rent,West,50.00
2015-08-04,Birch,IT,South,200.00
2015-08-11,Cedar,Rent,East,90.00
2015-08-18,Alder,Travel,North,40.00
2015-08-19,Alder,Travel,North,-10.00
2015-09-02,Birch,IT,South,70.00
2015-09-09,Alder,Travel,North,60.00
2015-09-16,Dune,Rent,West,
2015-10-01,Alder,Travel,North,120.00
2015-10-08,Birch,IT,South,20.00
2015-10-09,,,,7.00
2016-01-05,Alder,Travel,North,5.00
,Dune,Rent,West,500.00
"""


def _ledger(spark):
    rows = []
    for i, line in enumerate(LEDGER.strip().splitlines()):
        d, s, t, a, amt = [v or None for v in line.split(",")]
        rows.append(
            (
                "golden.csv",
                f"TX{i}",
                None,
                None,
                d,
                amt,
                s,
                datetime.date.fromisoformat(d) if d else None,
                Decimal(amt) if amt else None,
                s,
                t,
                a,
            )
        )
    schema = (
        "source_file string, transaction_number string, department string, entity string, date_of_payment string, "
        "amount string, supplier string, clean_date date, clean_amount decimal(18,2), clean_supplier string, "
        "clean_expense_type string, clean_expense_area string"
    )
    return spark.createDataFrame(rows, schema).select(*CLEAN_LEDGER_COLUMNS)


@pytest.fixture(scope="module")
def star(spark):
    return build_star(_ledger(spark))


def _d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def test_top_suppliers_overall(star):
    got = [(r.supplier_name, r.total_spend) for r in reports.top_suppliers(star).collect()]
    assert got == [("Dune", _d(550)), ("Birch", _d(370)), ("Alder", _d(315))]


def test_top_suppliers_monthly(star):
    got = [(r.year, r.month_name, r.supplier_name, r.monthly_spend, r.rank_position) for r in reports.top_suppliers_by_month(star).collect()]
    assert got == [
        (2015, "August", "Birch", _d(200), 1),
        (2015, "August", "Cedar", _d(90), 2),
        (2015, "August", "Alder", _d(30), 3),
        (2015, "July", "Alder", _d(100), 1),
        (2015, "July", "Birch", _d(80), 2),
        (2015, "July", "Cedar", _d(50), 3),
        (2015, "July", "Dune", _d(50), 3),
        (2015, "October", "Alder", _d(120), 1),
        (2015, "October", "Birch", _d(20), 2),
        (2015, "September", "Birch", _d(70), 1),
        (2015, "September", "Alder", _d(60), 2),
        (2015, "September", "Dune", None, 3),
        (2016, "January", "Alder", _d(5), 1),
    ]


def test_above_average_and_json(star):
    got = [(r.expense_type, r.two_month_spend) for r in reports.types_above_average(star).collect()]
    assert got == [("IT", _d(370)), ("Travel", _d(315))]
    mean = reports.mean_of_totals(star).first()
    assert (mean.type_count, mean.grand_total, mean.mean_total) == (3, _d(875), Decimal("291.666667"))
    text = reports.json_document(reports.types_above_average(star)).first().json_text
    assert text == (
        '{"ExpenseTypesAboveAverage":[{"ExpenseType":"IT","TwoMonthSpend":370.00},'
        '{"ExpenseType":"Travel","TwoMonthSpend":315.00}]}'
    )


def test_json_of_no_rows(spark, star):
    empty = reports.types_above_average(star).limit(0)
    assert json.loads(reports.json_document(empty).first().json_text) == {"ExpenseTypesAboveAverage": []}


def test_area_rank_movement(star):
    got = [
        (r.year, r.month_name, r.expense_area, r.monthly_spend, r.rank_position, r.previous_rank, r.movement, r.positions_moved)
        for r in reports.area_rank_movement(star, n=2).collect()
    ]
    assert got == [
        (2015, "July", "North", _d(100), 1, None, "New", None),
        (2015, "July", "South", _d(80), 2, None, "New", None),
        (2015, "August", "South", _d(200), 1, 2, "Up", 1),
        (2015, "August", "East", _d(90), 2, None, "New", None),
        (2015, "September", "South", _d(70), 1, 1, "No Change", 0),
        (2015, "September", "North", _d(60), 2, 1, "Down", 1),
        (2015, "October", "North", _d(120), 1, 2, "Up", 1),
        (2015, "October", "South", _d(20), 2, 1, "Down", 1),
        (2016, "January", "North", _d(5), 1, 1, "No Change", 0),
    ]


def test_area_rank_movement_calendar(star):
    got = {
        (r.year, r.month_name, r.expense_area): (r.previous_rank, r.movement)
        for r in reports.area_rank_movement(star, n=2, previous="calendar_month").collect()
    }
    # North skipped August, and January follows a gap, so both count as new.
    assert got[(2015, "September", "North")] == (None, "New")
    assert got[(2016, "January", "North")] == (None, "New")
    assert got[(2015, "October", "North")] == (2, "Up")


def test_time_hierarchy(star):
    got = [(r.year, r.month_name, r.supplier_name, r.monthly_spend, r.cumulative_spend, r.supplier_rank) for r in reports.time_hierarchy(star).collect()]
    head = got[:9]
    assert head == [
        (2015, "October", "Birch", _d(20), _d(370), 1),
        (2015, "September", "Birch", _d(70), _d(350), 2),
        (2015, "October", "Alder", _d(120), _d(310), 3),
        (2015, "August", "Birch", _d(200), _d(280), 4),
        (2015, "September", "Alder", _d(60), _d(190), 5),
        (2015, "August", "Cedar", _d(90), _d(140), 6),
        (2015, "August", "Alder", _d(30), _d(130), 7),
        (2015, "July", "Alder", _d(100), _d(100), 8),
        (2015, "July", "Birch", _d(80), _d(80), 9),
    ]
    assert sorted(got[9:12]) == sorted(
        [
            (2015, "July", "Cedar", _d(50), _d(50), 10),
            (2015, "July", "Dune", _d(50), _d(50), 10),
            (2015, "September", "Dune", None, _d(50), 10),
        ]
    )
    assert got[12] == (2016, "January", "Alder", _d(5), _d(315), 1)


def test_time_hierarchy_yearly_reset(star):
    got = {(r.year, r.month_name, r.supplier_name): (r.cumulative_spend, r.supplier_rank) for r in reports.time_hierarchy(star, reset_yearly=True).collect()}
    assert got[(2016, "January", "Alder")] == (_d(5), 1)
    assert got[(2015, "October", "Birch")] == (_d(370), 1)
