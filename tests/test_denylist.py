"""Denylist documents: repair, validation and extraction, against Python's own XML parser."""

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from ledgerhouse.operators import cleaning, denylist
from ledgerhouse.sources import tables
from tests.conftest import data_dir

# Denylist documents made up for the test: valid ones, broken ones and edge cases.
DOCS = [
    (1, "a", '<Suppliers>\n  <Supplier SupplierName="ELM PAPER LTD" Entity="Head Office" ExpenseArea="Print & Post"/>\n'
             '  <Supplier SupplierName="OAK & ASH" Entity="Head Office" ExpenseArea="Grounds"/>\n</Suppliers>'),
    (2, "a", '<?xml version="1.0" encoding="utf-8"?>\n<Suppliers><Supplier SupplierName="A &amp; B" Entity="X"/>'
             "<Supplier SupplierName=\"O'NEIL LTD\" ExpenseArea=\"Ops – Estates\"/></Suppliers>"),
    (3, "a", "<Suppliers><Supplier SupplierName=“CURLY LTD” Entity=\"Y\"/></Suppliers>"),
    (4, "b", '<Suppliers><Supplier SupplierName="UNCLOSED" Entity="Y">\n<Supplier SupplierName="Z"/></Suppliers>'),
    (5, "b", '<Vendors><Supplier SupplierName="WRONG ROOT"/></Vendors>'),
    (6, "b", "<Suppliers></Suppliers>"),
    (7, "b", None),
    (8, "c", '<Suppliers><Supplier SupplierName=" Spaced Name " Entity="Y"/><Supplier SupplierName=" Spaced Name " Entity="Y"/>'
             '<Supplier Entity="no name"/></Suppliers>'),
    (9, "c", '<Suppliers><Supplier SupplierName="X"/></Suppliers><trailing/>'),
    (10, "c", "<Suppliers><Supplier SupplierName='SINGLE'/></Suppliers>"),
    (11, "c", '<Suppliers><Supplier SupplierName="A &nbsp; B"/></Suppliers>'),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, list_name string, xml_text string")


def _python_repair(text):
    import re

    if text is None:
        return None
    s = re.sub(r"&(?!(?:[A-Za-z_:][-A-Za-z0-9._:]*|#[0-9]+|#x[0-9A-Fa-f]+);)", "&amp;", text)
    for a, b in [("–", "-"), ("—", "-"), ("“", '"'), ("”", '"'), ("'", "&apos;")]:
        s = s.replace(a, b)
    return s


def _python_expected():
    reasons, names = {}, []
    for doc_id, _, text in DOCS:
        fixed = _python_repair(text)
        if fixed is None:
            reasons[doc_id] = "null"
            continue
        try:
            root = ET.fromstring(fixed)
        except ET.ParseError:
            reasons[doc_id] = "malformed"
            continue
        if root.tag != "Suppliers":
            reasons[doc_id] = "wrong_root"
            continue
        for e in root.findall("Supplier"):
            names.append((doc_id, e.get("SupplierName"), e.get("Entity"), e.get("ExpenseArea")))
    return reasons, names


def test_repair_matches_rules(spark):
    got = {r["doc_id"]: r["repaired_text"] for r in denylist.repair_docs(_docs(spark)).collect()}
    assert got == {doc_id: _python_repair(text) for doc_id, _, text in DOCS}


def test_invalid_documents(spark):
    reasons, _ = _python_expected()
    got = {r["doc_id"]: r["reason"] for r in denylist.invalid_docs(_docs(spark)).collect()}
    assert got == reasons
    assert got[4] == "malformed" and got[5] == "wrong_root" and got[7] == "null" and got[9] == "malformed"
    assert 6 not in got


def test_names_match_python_parser(spark):
    _, names = _python_expected()
    got = sorted((tuple(r) for r in denylist.denylist_names(_docs(spark)).collect()), key=repr)
    assert got == sorted(names, key=repr)
    assert (2, "O'NEIL LTD", None, "Ops - Estates") in got
    assert (3, "CURLY LTD", "Y", None) in got
    assert sum(1 for g in got if g[1] == " Spaced Name ") == 2
    assert (8, None, "no name", None) in got


def test_blocked_name_keys(spark):
    # Blocked names made up for the test.
    blocked = spark.createDataFrame([("ELM PAPER LTD",), ("elm paper\tltd",), ("  ",), (None,)], "supplier_name string")
    got = {r["squashed_key"]: r["entries"] for r in denylist.blocked_name_keys(blocked).collect()}
    assert got == {"elmpaperltd": 2, "": 1}


def test_xml_check_runs_vectorised(spark):
    plan = denylist.classify_docs(_docs(spark)).select(F.col("reason"))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan


def test_names_of_elements_and_attributes_count_exactly(spark):
    # A denylist made up for the test: near misses of the expected names, and an entry that is not the root's child.
    xml = (
        '<Suppliers><supplier SupplierName="LOWER"/><Supplier suppliername="ATTRIBUTE"/><Group><Supplier SupplierName="NESTED"/></Group>'
        '<Supplier SupplierName="A &amp; B " Entity="E"/></Suppliers>'
    )
    docs = spark.createDataFrame([(1, "l", xml)], "doc_id long, list_name string, xml_text string")
    got = [tuple(r) for r in denylist.denylist_names(docs).collect()]
    assert sorted(got, key=str) == [(1, "A & B ", "E", None), (1, None, None, None)]


def test_names_within_two_edits_equal_comparing_every_pair(spark):
    from ledgerhouse.operators.similar import within_two_edits

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    names = ["a", "ab", "ba", "abc", "abcd", "acbd", "xabcd", "abécd", "abcdef", "fedcba", "aabbccdd", "", None]
    left, right = (spark.createDataFrame([(n,) for n in some], f"{c} string") for some, c in ((names, "a"), (names[::2] + ["zzzz"], "b")))
    want = {(a, b, distance(a, b)) for a in names for b in names[::2] + ["zzzz"] if a and b and distance(a, b) <= 2}
    got = [tuple(r) for r in within_two_edits(left, right, "a", "b").collect()]
    assert set(got) == want and len(got) == len(want)


def test_named_suppliers_are_removed_whatever_their_spelling(spark, scratch):
    import tempfile

    from ledgerhouse.plans import denylists, ledger
    from ledgerhouse.sources import sinks

    d, root = data_dir("odd"), tempfile.mkdtemp(prefix="named-", dir=scratch)
    before = {}
    for r in cleaning.exclude_trimmed(cleaning.drop_blank_rows(tables.payment_rows(spark, d)), ledger.denylist_inputs(spark, d)[0]).select("supplier").collect():
        key = None if r.supplier is None else r.supplier.lower().translate(dict.fromkeys(map(ord, " \t\u00a0")))
        before[key] = before.get(key, 0) + 1
    large = max((k for k in before if k), key=before.get)
    names = [large.upper(), " ".join(large), None, "No Such Supplier", "NOSUCH SUPPLIER"]
    got = {r.squashed_key: (r.supplier_name, r.removed_rows) for r in denylists.exclude_named_suppliers(spark, d, names, root).collect()}
    assert got == {large: (min(names[:2]), before[large]), "nosuchsupplier": ("NOSUCH SUPPLIER", 0)}
    left = spark.read.parquet(*sinks.latest_folders(spark, root, "payment_lines")).where("NOT named")
    assert left.count() == sum(before.values()) - before[large]
    assert denylists.exclude_named_suppliers(spark, d, [], root).collect() == []


def test_payments_after_the_day_of_listing(spark, scratch):
    import datetime
    import tempfile

    from ledgerhouse.plans import history

    # Payments and listings made up for the test.
    folder, day = tempfile.mkdtemp(prefix="late-", dir=scratch), lambda n: datetime.datetime(2017, 1, n, 23, 30)
    rows = [("Body ", " ACME", "05-01-2017", "1"), ("Body", " acme ", "06-01-2017", "2"), ("Body", " ACME", "07-01-2017", "x"), (None, " ACME", "09-01-2017", None)]
    rows += [("Body", " ACME", None, "9"), ("Body", "B & C", "31-12-2017", "4"), ("Body", "FREE", "31-12-2017", "5"), ("Body", None, "31-12-2017", "5")]
    spark.createDataFrame(rows, "entity string, supplier string, date_of_payment string, amount string").write.parquet(f"{folder}/payment_rows.parquet")
    xml = '<Suppliers><Supplier SupplierName="{}"/></Suppliers>'
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, list_name string, issued_at timestamp, xml_text string").write
    docs([(1, "l", day(8), xml.format("Acme")), (2, "bad", day(1), "<Suppliers>")]).parquet(f"{folder}/denylist_docs.parquet")
    docs([(3, "l", day(5), xml.format("ACME "))]).parquet(f"{folder}/denylist_reissues.parquet")
    spark.createDataFrame([(7, "b&c", day(9))], "entry_id long, supplier_name string, listed_at timestamp").write.parquet(f"{folder}/blocked_names.parquet")
    got = {(r.entity, r.text_key): tuple(r)[2:] for r in history.payments_after_listing(spark, folder).collect()}
    date = lambda *a: datetime.date(2017, *a)
    assert got == {
        ("Body", " acme"): (day(5), 2, 2, date(1, 6), date(1, 7)),
        (None, " acme"): (day(5), 1, None, date(1, 9), date(1, 9)),
        ("Body", "b & c"): (day(9), 1, 4, date(12, 31), date(12, 31)),
    }


def test_review_queue_ranks_near_misses_by_spend(spark, scratch):
    import tempfile

    from ledgerhouse.plans import denylists
    from ledgerhouse.schemas import PAYMENT_ROW_COLUMNS

    # Payments and lists made up for the test.
    folder = tempfile.mkdtemp(prefix="queue-", dir=scratch)
    paid = [(" Oak Paper Lt", "5"), ("OAK PAPER LT", "4"), ("ELM & CO", "9"), ("Elmm & co", "9"), ("ASH LIMITED", "x"), ("Far Away", "99")]
    rows = spark.createDataFrame(paid, "supplier string, amount string")
    rows.select("*", *[F.lit(None).cast("string").alias(c) for c in PAYMENT_ROW_COLUMNS if c not in rows.columns]).write.parquet(f"{folder}/payment_rows.parquet")
    names = "".join(f'<Supplier SupplierName="{n}"/>' for n in ("OAK PAPER LTD", " oak paper ltd", "ELMO & CO", "ASH LIMITEDS"))
    docs = [(1, "l", None, f"<Suppliers>{names}</Suppliers>")]
    spark.createDataFrame(docs, "doc_id long, list_name string, issued_at timestamp, xml_text string").write.parquet(f"{folder}/denylist_docs.parquet")
    spark.createDataFrame([("Oak PaperLtd",), ("ASH L1MITED",), (None,)], "supplier_name string").write.parquet(f"{folder}/blocked_names.parquet")
    got = [(r.queue_position, r.supplier, r.listed_name, r.denylist, r.distance, r.payments, r.spend) for r in denylists.denylist_review_queue(spark, folder).collect()]
    assert got == [
        (1, "ELM & CO", "ELMO & CO", "xml", 1, 1, 9),
        (1, "Elmm & co", "ELMO & CO", "xml", 1, 1, 9),
        (1, "OAK PAPER LT", "OAK PAPER LTD", "both", 1, 2, 9),
        (4, "ASH LIMITED", "ASH L1MITED", "inline", 1, 1, None),
        (4, "ASH LIMITED", "ASH LIMITEDS", "xml", 1, 1, None),
    ]


def test_listed_names_are_read_from_a_table_of_their_own(spark):
    """Spark then knows how few they are, and shuffles no payment lines to join them."""
    from ledgerhouse.plans.ledger import denylist_inputs

    names, _ = denylist_inputs(spark, data_dir("sf0.001"))
    assert names.count() and not [f for f in names.inputFiles() if "denylist_docs" in f]
