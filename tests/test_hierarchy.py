"""Hierarchy resolution and normalising on made-up rows with NULL, '' and spaced ids."""

from __future__ import annotations

from tillroll.operators import hierarchy
from tillroll.schemas import HIERARCHY_SCHEMA, POS_LINES_SCHEMA


def _hier(spark, rows):
    full = []
    for sku, label, stylclr, styl, subcat, cat, dept in rows:
        full.append((sku, label, stylclr, "sc", styl, "s", subcat, "sub", cat, "c", dept, "d", 0, 0, 0))
    return spark.createDataFrame(full, HIERARCHY_SCHEMA)


def _lines(spark, skus):
    return spark.createDataFrame([(f"o{i}", 1, "Sale", None, "ST1", s, "20240101", "FP", "1", "2.00", 0.0,
                                   None, None, "f", None) for i, s in enumerate(skus)], POS_LINES_SCHEMA)


def test_null_sku_resolves_null_safely_and_repeats_are_not_conflicts(spark):
    hier = _hier(spark, [("A", "a", "A-1", "S1", "SC1", "C1", "D1"),
                         ("A", "a", "A-1", "S1", "SC1", "C1", "D1"),      # exact repeat
                         ("B", "b", "B-1", "S2", "SC2", "C2", "D2"),
                         ("B", "b", "B-1", "S2", "SC9", "C2", "D2"),      # conflicting parent
                         (None, "n", "N-1", "S3", "SC3", "C3", "D3")])
    lines = _lines(spark, ["A", "B", None, "A ", "Z"])
    staged = {r.order_id: r for r in hierarchy.staged_fact(lines, hierarchy.sku_resolution(hier)).collect()}
    orphans = {r.order_id: r.reason for r in hierarchy.staged_fact_orphans(lines, hierarchy.sku_resolution(hier)).collect()}
    assert sorted(staged) == ["o0", "o2"]
    assert staged["o0"].dept_id == "D1" and staged["o2"].subcat_id == "SC3"
    assert orphans == {"o1": "conflicting_sku", "o3": "unknown_sku", "o4": "unknown_sku"}
    conflicts = {(r.level, r.id): r.variants for r in hierarchy.hierarchy_conflicts(hier).collect()}
    assert conflicts == {("sku", "B"): 2}


def test_normalize_keeps_blank_and_null_apart(spark):
    hier = _hier(spark, [("A", "a", "X", "S1", "SC1", "C1", "D1"),
                         ("B", "b", "X", "S1", "SC1", "C1", "D1 "),
                         ("C", "c", "X", "S1", "", "C1", None)])
    rows = {(r.level, r.id, r.parent_id) for r in hierarchy.normalize_hierarchy(hier).collect()}
    assert ("category", "C1", "D1") in rows and ("category", "C1", "D1 ") in rows
    assert ("category", "C1", None) in rows
    assert ("subcategory", "", "C1") in rows and ("subcategory", "SC1", "C1") in rows
    conflicts = {(r.level, r.id): r.variants for r in hierarchy.hierarchy_conflicts(hier).collect()}
    assert conflicts[("category", "C1")] == 3
    assert ("subcategory", "SC1") not in conflicts
