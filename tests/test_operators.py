"""Golden cases on small hand-built event rows: relabelling rules and playing time."""

from __future__ import annotations

from pyspark.sql import functions as F

from stylescout.operators import classify as C
from stylescout.operators import minutes as M
from stylescout.operators.rates import player_rates

FLAT = (
    "id string, type_name string, pass_length double, pass_end_x double, pass_end_y double, "
    "location_x double, location_y double"
)


def test_relabelling_follows_three_valued_logic(spark):
    rows = [
        ("long", "Pass", 50.0, 10.0, 40.0, 1.0, 1.0),
        ("no_length", "Pass", None, 110.0, 40.0, 1.0, 1.0),
        ("box", "Pass", 10.0, 110.0, 40.0, 1.0, 1.0),
        ("box_unknown", "Pass", 10.0, 110.0, None, 1.0, 1.0),
        ("final_third", "Pass", 10.0, 90.0, 10.0, 1.0, 1.0),
        ("plain", "Pass", 10.0, 50.0, 40.0, 1.0, 1.0),
        ("no_end_x", "Pass", 10.0, None, 10.0, 1.0, 1.0),
        ("edge_box", "Pass", 40.0, 102.0, 18.0, 1.0, 1.0),
        ("shot_in", "Shot", None, None, None, 105.0, 40.0),
        ("shot_far_no_y", "Shot", None, None, None, 90.0, None),
        ("shot_near_no_y", "Shot", None, None, None, 110.0, None),
        ("low", "Pressure", None, None, None, 40.0, 5.0),
        ("middle", "Pressure", None, None, None, 40.5, 5.0),
        ("middle_edge", "Pressure", None, None, None, 80.0, 5.0),
        ("high", "Pressure", None, None, None, 80.1, 5.0),
        ("off_pitch", "Pressure", None, None, None, 130.0, 5.0),
        ("no_x", "Pressure", None, None, None, None, 5.0),
        ("carry", "Carry", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, FLAT)
    got = {r["id"]: r["t"] for r in df.select("id", C.classified_type(F.lit(40.0)).alias("t")).collect()}
    assert got == {
        "long": "Long.Pass",
        "no_length": None,
        "box": "Pass.into.Box",
        "box_unknown": None,
        "final_third": "Pass.into.Finalthird",
        "plain": "Pass",
        "no_end_x": None,
        "edge_box": "Long.Pass",
        "shot_in": "Shot.in.box",
        "shot_far_no_y": "Shot.outside.box",
        "shot_near_no_y": None,
        "low": "Low.Pressure",
        "middle": "Middle.Pressure",
        "middle_edge": "Middle.Pressure",
        "high": "High.Pressure",
        "off_pitch": "High.Pressure",
        "no_x": None,
        "carry": "Carry",
    }
    assert "Pass.in.Finalthird" not in got.values()


LINEUP = "array<struct<player:struct<id:bigint,name:string>,position:struct<id:int,name:string>,jersey_number:int>>"
EVENTS = (
    "id string, match_id bigint, minute int, type_name string, team_id bigint, player_id bigint, "
    f"tactics_lineup {LINEUP}, substitution_replacement_id bigint, substitution_replacement_name string"
)


def lineup(*players):
    return [((p, f"Player {p}"), (23, "Center Forward"), p) for p in players]


def event(i, match, minute, kind, team, player=None, xi=None, on=None):
    return (f"e{i}", match, minute, kind, team, player, xi, on, f"Player {on}" if on else None)


def test_stints_follow_lineups_and_substitutions(spark):
    rows = [
        event(1, 1, 0, "Starting XI", 10, xi=lineup(1, 2)),
        event(2, 1, 0, "Starting XI", 20, xi=lineup(3, 4)),
        event(3, 1, 10, "Pass", 10, player=1),
        event(4, 1, 30, "Foul Committed", 20, player=3),  # a red card does not end the stint
        event(5, 1, 60, "Substitution", 10, player=2, on=5),
        event(6, 1, 70, "Pass", 10, player=5),
        event(7, 1, 80, "Substitution", 10, player=5, on=6),  # player 6 never acts: no stint
        event(8, 1, 93, "Half End", 20),
        event(9, 2, 0, "Starting XI", 10, xi=lineup(1)),  # the other team's line-up is missing
        event(10, 2, 95, "Pass", 10, player=1),
    ]
    events = spark.createDataFrame(rows, EVENTS)
    stints = {
        (r["match_id"], r["player_id"]): (r["time_in"], r["time_out"], r["minutes_played"])
        for r in M.player_stints(events).collect()
    }
    assert stints == {
        (1, 1): (0, 93, 93),
        (1, 2): (0, 60, 60),
        (1, 3): (0, 93, 93),
        (1, 4): (0, 93, 93),
        (1, 5): (60, 80, 20),
        (2, 1): (0, 95, 95),
    }
    totals = {r["player_id"]: r["total_minutes"] for r in M.total_minutes(M.player_stints(events)).collect()}
    assert totals == {1: 188, 2: 60, 3: 93, 4: 93, 5: 20}
    assert {r["match_id"]: r["match_length"] for r in M.match_lengths(events).collect()} == {1: 93, 2: 95}


def test_rates_fill_zero_and_handle_zero_minutes(spark):
    schema = (
        "player_id bigint, total_minutes bigint, position_name string, shot_xg double, shot_type_name string, "
        "shot_outcome_name string"
    )
    rows = [
        (1, 90, "Center Forward", 0.5, "Open Play", "Goal"),
        (1, 90, "Center Forward", 0.8, "Penalty", "Saved"),
        (1, 90, "Goalkeeper", 0.9, "Open Play", "Goal"),  # not an attacking position
        (2, 0, "Left Wing", None, None, None),  # no minutes: every rate is 0
        (3, 45, "Left Back", 0.3, "Open Play", "Goal"),  # no attacking event: no row
    ]
    rates = {r["player_id"]: r for r in player_rates(spark.createDataFrame(rows, schema), ["xg", "npxg", "goals"]).collect()}
    assert set(rates) == {1, 2}
    assert rates[1]["xg"] == 1.3 and rates[1]["npxg"] == 0.5 and rates[1]["goals"] == 1.0
    assert rates[2]["xg"] == 0.0 and rates[2]["npxg"] == 0.0 and rates[2]["goals"] == 0.0


def test_assists_link_within_their_group(spark):
    from stylescout.operators.assists import linked_goal_assists

    assists = spark.createDataFrame([(1, "s", True), (2, "s", True)], "season_id int, pass_assisted_shot_id string, pass_goal_assist boolean")
    shots = spark.createDataFrame([(2, "s", 0.5)], "season_id int, id string, shot_xg double")
    found = {r["season_id"]: r["xa"] for r in linked_goal_assists(assists, shots, ["season_id"]).collect()}
    assert found == {1: 0.0, 2: 0.5}


def test_deduplication_reads_only_what_is_used(spark, small_dir):
    from stylescout.sources.events import latest_versions_by_id
    from stylescout.sources.tables import read_match_events

    lengths = latest_versions_by_id(read_match_events(spark, small_dir)).groupBy("match_id").agg({"minute": "max"})
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,match_id:bigint,minute:int,ingested_at:timestamp>" in plan
