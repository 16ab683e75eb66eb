"""Foreign keys are looked up without sorting the rows that hold them."""

from subrev.operators.quality import check_relationships
from subrev.plans import quality


def test_orphans_are_counted_without_a_join(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "fk bigint")
    parent = spark.createDataFrame([(1,), (1,), (4,), (None,)], "pk bigint")
    orphans = check_relationships(child, "fk", parent, "pk")
    assert "Join" not in orphans._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, orphans.collect())) == [(2, 1), (3, 2)]


def test_membership_in_a_large_parent_sorts_no_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "fits_broadcast", lambda keys: False)
    rows = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "id bigint, fk bigint")
    parent = spark.createDataFrame([(7,), (7,), (None,)], "pk bigint")
    flagged = quality._member(rows, "fk", parent, "pk", "known")
    assert "Sort" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.id, r.known) for r in flagged.collect()) == [(1, True), (2, True), (3, False), (4, False)]
