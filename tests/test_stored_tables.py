import tempfile

import pytest

from ledgerhouse.plans import stored_tables
from ledgerhouse.sources import sinks


def test_tables_of_different_ages_get_the_columns_they_lack(spark, scratch):
    root = tempfile.mkdtemp(prefix="stored-", dir=scratch)
    old = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id int, supplier string")
    new = spark.createDataFrame([(2, "B", "kept")], "id int, supplier string, CLEAN_SUPPLIER string")
    sinks.commit_snapshots(spark, root, "1", {"old": sinks.write_snapshot(old, root, "old", "1"), "new": sinks.write_snapshot(new, root, "new", "1")})
    columns = {"clean_supplier": "string", "clean_amount": "decimal(18,2)"}
    first = stored_tables.upgrade_tables(spark, root, ["old", "new"], columns)
    read = {name: spark.read.parquet(*folders) for name, folders in first.items()}
    assert read["old"].dtypes == [("id", "int"), ("supplier", "string"), ("clean_supplier", "string"), ("clean_amount", "decimal(18,2)")]
    assert sorted(map(str, read["old"].select("id", "supplier").collect())) == sorted(map(str, old.collect()))
    assert [tuple(r) for r in read["new"].collect()] == [(2, "B", "kept", None)]
    # A second run writes nothing.
    assert stored_tables.upgrade_tables(spark, root, ["old", "new"], columns) == first == {n: sinks.latest_folders(spark, root, n) for n in first}
    with pytest.raises(FileNotFoundError):
        stored_tables.upgrade_tables(spark, root, ["other"], columns)
    whole = stored_tables.upgraded_ledger(spark, root, ["old", "new"], ["id", "clean_supplier"])
    assert sorted(map(str, whole.collect())) == ["Row(id=1, clean_supplier=None)", "Row(id=1, clean_supplier=None)", "Row(id=2, clean_supplier='kept')", "Row(id=None, clean_supplier=None)"]
