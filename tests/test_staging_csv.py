"""Reading monthly CSV files of different header layouts, aligned by name."""

import os
import tempfile

from ledgerhouse.plans import staging
from ledgerhouse.sources.csv_files import header_layout, normalise_header_name
from ledgerhouse.schemas import STAGING_COLUMNS

FULL = "Department,Entity,Date of Payment,Expense Type,Expense Area,Supplier,Transaction Number,Amount,Description,Supplier Post Code,Supplier Type,Contract Number,Project Code,Expenditure Type"
SHORT = "department,entity,date_of_payment,expense_type,expense_area,supplier,transaction_number,amount,description,supplier_post_code,supplier_type,contract_number"
REORDERED = "Entity,Department,Supplier,Date of Payment,Amount,Transaction Number,Expense Type,Expense Area,Description,Supplier Type,Supplier Post Code,Project Code,Contract Number,Expenditure Type"


def test_layouts():
    assert header_layout([normalise_header_name(n) for n in FULL.split(",")]) == "full"
    assert header_layout([normalise_header_name(n) for n in SHORT.split(",")]) == "short"
    assert header_layout([normalise_header_name(n) for n in REORDERED.split(",")]) == "reordered"
    assert header_layout(["a", "b"]) == "unknown"


def test_files_of_three_layouts_align_by_name(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    # Payment lines made up for the test.
    files = {
        "full/spend-A-2015-07.csv": FULL + "\n"
        'D1,E1,01-07-2015,IT,North,"ELM, PAPER",TX1,"£1,000.00","two\nlines",AB1 2CD,Private Sector,,P1,Capital\n'
        "D1,E1,,,,,,,,,,,,\n",
        "short/spend-A-2015-08.csv": SHORT + "\n" 'D2,E2,02-08-2015,Rent,South," padded ",TX2,5,"say ""hi""",,Charity,CN/1\n',
        "reordered/spend-A-2015-09.csv": REORDERED + "\n" 'E3,D3,OAK,03-09-2015,-4.50,TX3,Travel,East,"",Overseas,ZZ9,P3,CN/3,Admin\n',
    }
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    groups = [([os.path.join(folder, g)], "UTF-8") for g in ["full", "short", "reordered"]]
    staged = staging.stage_files(spark, groups, root=os.path.join(folder, "warehouse"))
    assert staged.columns == STAGING_COLUMNS + ["source_file"]
    rows = {(r.source_file, r.transaction_number): r for r in staged.collect()}
    assert len(staged.collect()) == 4
    a = rows[("spend-A-2015-07.csv", "TX1")]
    assert (a.department, a.supplier, a.amount, a.description, a.project_code) == ("D1", "ELM, PAPER", "£1,000.00", "two\nlines", "P1")
    assert a.contract_number is None
    b = rows[("spend-A-2015-08.csv", "TX2")]
    assert (b.supplier, b.description, b.project_code, b.expenditure_type) == (" padded ", 'say "hi"', None, None)
    c = rows[("spend-A-2015-09.csv", "TX3")]
    assert (c.department, c.entity, c.supplier, c.amount, c.supplier_post_code, c.description) == ("D3", "E3", "OAK", "-4.50", "ZZ9", "")
    blank = rows[("spend-A-2015-07.csv", None)]
    assert all(getattr(blank, col) is None for col in STAGING_COLUMNS if col not in ("department", "entity"))


def test_every_declared_encoding_is_read(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    groups, supplier = [], "Café “Ž” – €5"
    for encoding in ("utf-8", "utf-8-sig", "windows-1252", "iso-8859-1"):
        name = supplier if encoding != "iso-8859-1" else "Café £5"
        path = os.path.join(folder, f"{encoding}.csv")
        with open(path, "w", encoding=encoding) as f:
            f.write(f"Supplier,Description\n{name},{'x' * 200_000}\n")
        groups.append(([path], encoding))
    staged = staging.stage_files(spark, groups, root=os.path.join(folder, "warehouse"))
    got = {r.source_file: (r.supplier, len(r.description)) for r in staged.collect()}
    assert got.pop("iso-8859-1.csv") == ("Café £5", 200_000)
    assert len(got) == 3 and set(got.values()) == {(supplier, 200_000)}
