import datetime
import decimal
import math
import os
import sys
import tempfile
from collections import Counter
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

LANDED_TABLES = ["payment_rows", "feed_files", "denylist_docs", "blocked_names", "partner_rows"]


def data_dir(name: str) -> str:
    """A folder of landed test tables under TEST_DATA_DIR ('sf0.001', 'sf0.01', 'sf0.1', 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="ledgerhouse-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    os.environ.setdefault("PYTHONPATH", str(ROOT))
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ledgerhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.ledgerhouse.output.dir", os.path.join(scratch, "out"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.executorEnv.PYTHONPATH", str(ROOT))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck_rows(sql: str, folder: str):
    """Run reference SQL over the landed tables of ``folder`` in DuckDB."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.000001")).normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False, order_cols=None):
    """The DataFrame holds the same rows as the SQL (as a multiset, or in order)."""
    cols, expected = duck_rows(sql, folder)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, e = norm_rows(got), norm_rows(expected)
    if ordered:
        idx = [cols.index(c) for c in (order_cols or cols)]
        assert [tuple(r[i] for i in idx) for r in g] == [tuple(r[i] for i in idx) for r in e]
    diff_missing = Counter(e) - Counter(g)
    diff_extra = Counter(g) - Counter(e)
    assert not diff_missing and not diff_extra, (
        f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]} "
        f"(got {len(g)} rows, expected {len(e)})"
    )
