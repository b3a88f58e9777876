"""Merging a partner's warehouse equals one build over the lines of both."""

import tempfile

import pytest

from ledgerhouse.operators import star
from ledgerhouse.plans import partners, upkeep, warehouse
from ledgerhouse.plans.ledger import lines_frame
from tests.conftest import assert_same_rows, data_dir
from tests.test_upkeep import _contents, _keys


def _warehouses(spark, scratch, d):
    """Our warehouse and the partner's."""
    own, partner = (tempfile.mkdtemp(prefix=f"{name}-", dir=scratch) for name in ("own", "partner"))
    warehouse.build_warehouse(spark, d, own)
    warehouse.write_warehouse(spark, lines_frame(spark, d, table="partner_rows"), partner, "1")
    return own, partner


def test_merged_warehouse_equals_one_build(spark, scratch):
    d = data_dir("odd")
    own, partner = _warehouses(spark, scratch, d)
    keys = _keys(spark, own)
    assert_same_rows(partners.merge_partner_warehouse(spark, d, own, partner), partners.MERGE_PARTNER_WAREHOUSE_SQL, d)
    merged = _contents(spark, own)
    assert keys.items() <= _keys(spark, own).items()
    partners.merge_warehouse(spark, own, partner, "partner")
    assert _contents(spark, own) == merged
    # Denylists that are issued later reach the merged lines too.
    removed = sum(r.removed_rows for r in upkeep.apply_denylist_updates(spark, d, own).collect())
    assert removed > 0 and len(_contents(spark, own)["fact"]) == len(merged["fact"]) - removed


def test_equal_keys_of_different_members_stay_apart(spark, scratch, monkeypatch):
    # Names of one length share a hash, so most keys of the two warehouses clash.
    monkeypatch.setattr(star, "member_hash", lambda key: star.F.length(key))
    d = data_dir("sf0.001")
    own, partner = _warehouses(spark, scratch, d)
    keys, theirs = _keys(spark, own), _keys(spark, partner)
    assert {v for k, v in theirs.items() if keys.get(k) != v} & set(keys.values())
    assert_same_rows(partners.merge_partner_warehouse(spark, d, own, partner), partners.MERGE_PARTNER_WAREHOUSE_SQL, d)
    assert keys.items() <= _keys(spark, own).items()


def test_members_keep_their_hash_when_an_earlier_name_arrives(spark):
    rows = lambda *names: spark.createDataFrame([("dim_supplier", n, 1, None, 201501) for n in names], star.TOTALS_SCHEMA)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(star, "member_hash", lambda key: star.F.length(key))
        assert star.numbered_members(rows("ab", "cd")) == {"dim_supplier": {"cd": 1}}
        assert star.numbered_members(rows("ab", "cd"), held=rows("cd")) == {"dim_supplier": {"ab": 1}}
        assert star.numbered_members(rows("aa"), {"dim_supplier": {"cd": 1}}, rows("ab", "cd")) == {"dim_supplier": {"cd": 1, "aa": 2}}
