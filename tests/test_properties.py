"""Property tests: relabelling against a plain three-valued statement of the rules, and invariants."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stylescout.operators import classify as C
from stylescout.plans import minutes, profiles


def t_and(*parts):
    """SQL AND over True, False and None (unknown)."""
    if any(p is False for p in parts):
        return False
    if any(p is None for p in parts):
        return None
    return True


def cmp(a, op, b):
    if a is None or b is None:
        return None
    return {"ge": a >= b, "gt": a > b, "lt": a < b, "le": a <= b}[op]


def in_box(x, y):
    return t_and(cmp(x, "ge", 102.0), cmp(y, "gt", 18.0), cmp(y, "lt", 62.0))


def expected(kind, length, end_x, end_y, x, y, threshold):
    if kind == "Pass":
        for test, label in (
            (cmp(length, "ge", threshold), "Long.Pass"),
            (in_box(end_x, end_y), "Pass.into.Box"),
            (cmp(end_x, "gt", 80.0), "Pass.into.Finalthird"),
        ):
            if test is None:
                return None
            if test:
                return label
        return "Pass"
    if kind == "Shot":
        test = in_box(x, y)
        return None if test is None else ("Shot.in.box" if test else "Shot.outside.box")
    if kind == "Pressure":
        if x is None:
            return None
        return "Low.Pressure" if x <= 40 else "Middle.Pressure" if x <= 80 else "High.Pressure"
    return kind


# Coordinates include the rule boundaries, off-pitch values and missing values.
coordinate = st.one_of(st.none(), st.sampled_from([0.0, 18.0, 40.0, 62.0, 80.0, 102.0, 120.0, 130.0]), st.floats(-5, 130))
row = st.tuples(
    st.sampled_from(["Pass", "Shot", "Pressure", "Carry"]),
    st.one_of(st.none(), st.floats(0, 90)),
    coordinate,
    coordinate,
    coordinate,
    coordinate,
)


@settings(max_examples=4, deadline=None)
@given(rows=st.lists(row, min_size=1, max_size=300), threshold=st.sampled_from([30.0, 40.0, 55.5]))
def test_relabelling_matches_three_valued_rules(spark, rows, threshold):
    keyed = [(f"e{i}", *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(
        keyed,
        "id string, type_name string, pass_length double, pass_end_x double, pass_end_y double, "
        "location_x double, location_y double",
    )
    got = {r["id"]: r["t"] for r in df.select("id", C.classified_type(F.lit(threshold)).alias("t")).collect()}
    for key, kind, length, end_x, end_y, x, y in keyed:
        assert got[key] == expected(kind, length, end_x, end_y, x, y, threshold), (kind, length, end_x, end_y, x, y)


def test_rate_and_row_invariants(spark, odd_dir):
    xg = {r["player_id"]: r["xg"] for r in profiles.xg_rate(spark, odd_dir).collect()}
    npxg = {r["player_id"]: r["npxg"] for r in profiles.non_penalty_xg_rate(spark, odd_dir).collect()}
    assert set(xg) == set(npxg)
    assert all(npxg[p] <= xg[p] + 1e-12 for p in xg)
    classified = profiles.classified_event_types(spark, odd_dir).count()
    assert classified == minutes.events_with_minutes(spark, odd_dir).count()
