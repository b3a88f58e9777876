"""Sketches, sampling and clustering checked against exact brute-force answers."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerhouse.functions.keys import post_code_key, squashed_key, text_key
from ledgerhouse.plans import analysis
from ledgerhouse.plans.ledger import ledger_frame
from ledgerhouse.sources import tables
from tests.conftest import data_dir

SF = "sf0.01"


def test_approx_distinct_within_five_percent(spark):
    d = data_dir(SF)
    exact = (
        ledger_frame(spark, d)
        .where(F.col("clean_date").isNotNull() & F.col("clean_supplier").isNotNull())
        .groupBy(F.year("clean_date").alias("year"), F.month("clean_date").alias("month"))
        .agg(F.count_distinct(text_key("clean_supplier")).alias("n"))
    )
    exact = {(r.year, r.month): r.n for r in exact.collect()}
    approx = {(r.year, r.month): r.approx_suppliers for r in analysis.approx_distinct_suppliers_by_month(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_approx_quantiles_rank_error(spark):
    d = data_dir(SF)
    ledger = ledger_frame(spark, d).where(F.col("clean_expense_type").isNotNull() & F.col("clean_amount").isNotNull())
    groups = defaultdict(list)
    for r in ledger.select(text_key("clean_expense_type").alias("k"), "clean_amount").collect():
        groups[r.k].append(r.clean_amount)
    got = {r.expense_type.lower(): r for r in analysis.approx_amount_quantiles(spark, d).collect()}
    assert len(got) == len(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        row = got[k]
        assert row.amounts == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = q * n
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (k, q, v, lo, hi, target)


def test_approx_top_suppliers_bounds(spark):
    d = data_dir(SF)
    ledger = ledger_frame(spark, d).where(F.col("clean_supplier").isNotNull())
    counts = Counter(r.k for r in ledger.select(text_key("clean_supplier").alias("k")).collect())
    n = sum(counts.values())
    got = {r.supplier_name.lower().rstrip(" "): r.approx_rows for r in analysis.approx_top_suppliers(spark, d).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, a in got.items():
        assert abs(a - counts[k]) <= 0.005 * n


def test_audit_sample_bounds(spark):
    d = data_dir(SF)
    sample = analysis.audit_sample_by_area(spark, d, seed=11)
    ledger = ledger_frame(spark, d)
    strata = Counter(r.k for r in ledger.select(text_key("clean_expense_area").alias("k")).collect())
    got = Counter((r.stratum or "").lower().rstrip(" ") if r.stratum is not None else None for r in sample.collect())
    for k, n in strata.items():
        kk = k if k is not None else None
        c = got.get(kk, 0)
        assert c >= 1
        assert abs(c - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1, (k, n, c)
    # A sub-multiset of the ledger, and repeatable for a seed.
    assert sample.drop("stratum").exceptAll(ledger).count() == 0
    again = analysis.audit_sample_by_area(spark, d, seed=11)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, sample.collect()))


def test_supplier_clusters_match_union_find(spark):
    d = data_dir("sf0.001")
    rows = tables.payment_rows(spark, d, ["supplier", "supplier_post_code"]).where(F.col("supplier").isNotNull())
    pairs = rows.select(
        F.rtrim("supplier").alias("node"), squashed_key(F.rtrim("supplier")).alias("sq"), post_code_key("supplier_post_code").alias("pc")
    ).distinct().collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for p in pairs:
        find(("n", p.node))
        union(("n", p.node), ("k", p.sq))
        if p.pc is not None:
            union(("n", p.node), ("p", p.pc))
    comps = defaultdict(list)
    for p in {p.node for p in pairs}:
        comps[find(("n", p))].append(p)
    expected = {}
    for members in comps.values():
        for m in members:
            expected[m] = (min(members), len(members))
    got = {r.supplier: (r.cluster, r.cluster_size) for r in analysis.supplier_name_clusters(spark, d).collect()}
    assert got == expected


def test_spend_rollup_children_add_up(spark):
    from ledgerhouse.plans import dashboard

    rows = dashboard.spend_time_rollup(spark, data_dir("sf0.001")).collect()
    by = {(r.grain, r.year, r.quarter, r.month): r for r in rows}
    for (grain, year, quarter, month), r in by.items():
        if grain == "year":
            kids = [v for (g, y, q, m), v in by.items() if g == "quarter" and y == year]
        elif grain == "quarter":
            kids = [v for (g, y, q, m), v in by.items() if g == "month" and y == year and q == quarter]
        else:
            continue
        assert sum(k.payments for k in kids) == r.payments
        assert sum((k.spend for k in kids if k.spend is not None), start=0) == (r.spend or 0)


def test_sample_does_not_depend_on_how_rows_are_joined(spark):
    from ledgerhouse.operators.sampling import stratified_sample

    rows = spark.range(5000).selectExpr("id", "id % 7 AS k", "IF(id = 3, 'rare', 'common') AS stratum")
    names = spark.range(7).selectExpr("id AS k", "concat('n', id) AS name")
    draws = []
    for kind, parts in (("broadcast", 2), ("merge", 5), ("shuffle_hash", 3)):
        joined = rows.repartition(parts).join(names.hint(kind), "k").select("id", "name", "stratum")
        draws.append({r.id for r in stratified_sample(joined, "stratum", 0.05, 9).collect()})
    assert draws[0] == draws[1] == draws[2] and 3 in draws[0] and 150 < len(draws[0]) < 350


def test_a_long_chain_is_one_component(spark):
    from ledgerhouse.operators.graph import connected_components

    edges = spark.range(300).selectExpr("id AS node", "id AS group").union(spark.range(299).selectExpr("id + 1", "id"))
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_equal_rows_are_drawn_apart(spark):
    from ledgerhouse.operators.sampling import stratified_sample

    # A hundred rows that each occur 2,500 times.
    rows = spark.range(250_000).selectExpr("id % 100 AS id", "'all' AS stratum")
    for seed in range(4):
        drawn = stratified_sample(rows, "stratum", 0.01, seed).groupBy("id").count().collect()
        assert abs(sum(r["count"] for r in drawn) - 2500) <= 4 * 50 + 1 and max(r["count"] for r in drawn) < 60
    rare = stratified_sample(rows.where("id = 7").limit(3), "stratum", 1e-9, 1)
    assert rare.count() == 1


def test_a_draw_gathers_only_rows_that_it_can_keep(spark):
    from ledgerhouse.operators import sampling

    # Most rows occur once, one five times.
    rows = spark.range(20_000).selectExpr("IF(id < 5, 0, id) AS id", "'all' AS stratum")
    promising = [r.id for r in sampling._promising(rows, 0.01, 3).collect()]
    drawn = {r.id for r in sampling._drawn(rows, 3).where("_u < 0.01").collect()}
    assert promising.count(0) == 5 and drawn <= set(promising) and len(promising) < 1000
