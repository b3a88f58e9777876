"""Cleaning rules on hand-made lines, odd values included."""

import datetime
from decimal import Decimal

import pytest

from ledgerhouse.functions import mask_withheld, mask_withheld_trimmed, parse_amount, parse_payment_date
from ledgerhouse.functions.keys import squashed_key, text_key, trimmed_key
from ledgerhouse.operators import cleaning

D = datetime.date


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01-07-2015", D(2015, 7, 1)),
        ("1-7-2015", D(2015, 7, 1)),
        ("01/07/2015", D(2015, 7, 1)),
        ("01.07.2015", D(2015, 7, 1)),
        ("  01-07-2015 ", D(2015, 7, 1)),
        ("29-02-2016", D(2016, 2, 29)),
        ("31-02-2015", None),
        ("29-02-2015", None),
        ("07-13-2015", None),
        ("2015-07-01", None),
        ("01-07-15", None),
        ("01-07-2015 10:00", None),
        ("\t01-07-2015", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_payment_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_payment_date("s")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("£1,234.50", Decimal("1234.50")),
        ('"£2,000"', Decimal("2000.00")),
        ("-£45.10", Decimal("-45.10")),
        ("1.005", Decimal("1.01")),
        ("-1.005", Decimal("-1.01")),
        ("+5", Decimal("5.00")),
        (".5", Decimal("0.50")),
        ("5.", Decimal("5.00")),
        ("  12.00  ", Decimal("12.00")),
        ("1.234,56", Decimal("1.23")),
        ("9999999999999999.99", Decimal("9999999999999999.99")),
        ("9999999999999999.995", None),
        ("10000000000000000", None),
        ("(12.00)", None),
        ("12.00-", None),
        ("n/a", None),
        ("1e3", None),
        ("1_000", None),
        ("", None),
        ("12\n", None),
        (None, None),
    ],
)
def test_parse_amount(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_amount("s")).first()[0] == expected


MARKER = "Personal Expense, Name Withheld"


@pytest.mark.parametrize(
    "supplier,final,first",
    [
        (MARKER, "WITHHELD", "WITHHELD"),
        (MARKER.upper() + "  ", "WITHHELD", "WITHHELD"),
        (" " + MARKER, " " + MARKER, "WITHHELD"),
        (MARKER + "\t", MARKER + "\t", MARKER + "\t"),
        ("ACME LTD", "ACME LTD", "ACME LTD"),
        (None, None, None),
    ],
)
def test_masking_passes(spark, supplier, final, first):
    df = spark.createDataFrame([(supplier,)], "s string")
    row = df.select(mask_withheld("s"), mask_withheld_trimmed("s")).first()
    assert (row[0], row[1]) == (final, first)


def test_keys(spark):
    df = spark.createDataFrame([(" Elm Paper\tLtd  ",)], "s string")
    row = df.select(text_key("s"), trimmed_key("s"), squashed_key("s")).first()
    assert row[0] == " elm paper\tltd"
    assert row[1] == "elm paper\tltd"
    assert row[2] == "elmpaperltd"


LINE = "department string, entity string, expense_type string, supplier string, amount string, source_file string"


def test_drop_blank_rows_keeps_amount_only_and_empty_text(spark):
    rows = [
        (None, None, None, None, None, "a"),  # blank: dropped
        (None, None, None, None, "5", "a"),  # only an amount: kept
        ("", None, None, None, None, "a"),  # empty text is not NULL: kept
        (None, None, None, None, None, "a"),  # repeated blank: dropped
    ]
    out = cleaning.drop_blank_rows(spark.createDataFrame(rows, LINE))
    assert out.count() == 2


def test_exclusion_passes(spark):
    # Supplier names made up for the test.
    names = spark.createDataFrame([("ELM PAPER LTD",), ("OAK & ASH",), ("ELM PAPER LTD",), (None,)], "supplier_name string")
    blocked = spark.createDataFrame([("elm paper ltd",), ("birch  co",)], "supplier_name string")
    suppliers = [
        "ELM PAPER LTD",
        "elm paper ltd",
        "  ELM PAPER LTD  ",
        "OAK & ASH",
        "ELMPAPER LTD",
        "ELM\tPAPER LTD",
        "ELM PAPER LTD",
        "ELM PAPER LTD.",
        "BIRCH CO",
        None,
    ]
    rows = spark.createDataFrame([("d", "e", "t", s, "1", "f") for s in suppliers], LINE)
    after_xml = cleaning.exclude_trimmed(rows, names)
    kept_xml = sorted((r["supplier"] or "") for r in after_xml.collect())
    assert kept_xml == sorted(["ELMPAPER LTD", "ELM\tPAPER LTD", "ELM PAPER LTD", "ELM PAPER LTD.", "BIRCH CO", ""])
    after_inline = cleaning.exclude_squashed(after_xml, blocked)
    kept = sorted((r["supplier"] or "") for r in after_inline.collect())
    assert kept == ["", "ELM PAPER LTD."]
    assert cleaning.denylist_matches(after_inline, blocked).count() == 0
    flagged = cleaning.flag_exclusions(rows, names, blocked)
    counts = {r["removed_by"]: r["count"] for r in flagged.groupBy("removed_by").count().collect()}
    assert counts == {"xml": 4, "inline": 4, None: 2}


def test_clean_ledger_columns(spark):
    rows = spark.createDataFrame(
        [("Dept", "Body", "05/07/2015", "IT", "North", "Personal Expense, Name Withheld ", "TX1", "£1,000.005", "f.csv")],
        "department string, entity string, date_of_payment string, expense_type string, expense_area string, "
        "supplier string, transaction_number string, amount string, source_file string",
    )
    empty = spark.createDataFrame([], "supplier_name string")
    row = cleaning.clean_ledger(rows, empty, empty).first()
    assert row["clean_date"] == D(2015, 7, 5)
    assert row["clean_amount"] == Decimal("1000.01")
    assert row["clean_supplier"] == "WITHHELD"
    assert row["clean_expense_type"] == "IT" and row["clean_expense_area"] == "North"
    assert row["supplier"] == "Personal Expense, Name Withheld "


def test_cleaning_never_shuffles_payment_lines(spark):
    """The clean ledger plan has no exchange of the payment lines themselves."""
    from ledgerhouse.plans.ledger import ledger_frame
    from tests.conftest import data_dir

    plan = ledger_frame(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_trimmed_masking_pass_on_request(spark):
    rows = spark.createDataFrame(
        [(None, None, None, None, None, " Personal Expense, Name Withheld", None, "1", "f.csv")],
        "department string, entity string, date_of_payment string, expense_type string, expense_area string, "
        "supplier string, transaction_number string, amount string, source_file string",
    )
    empty = spark.createDataFrame([], "supplier_name string")
    assert cleaning.clean_ledger(rows, empty, empty).first()["clean_supplier"] == " Personal Expense, Name Withheld"
    assert cleaning.clean_ledger(rows, empty, empty, mask="trimmed").first()["clean_supplier"] == "WITHHELD"
