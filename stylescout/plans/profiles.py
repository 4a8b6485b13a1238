"""Queries on event classes, per-90 rates and attacker profiles of the default competition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import vocabulary as V
from ..operators import classify as C
from ..operators.assists import link_assists as link_assist_values
from ..operators.profiles import match_requests, profiles_long, select_features as select_feature_set, to_long
from ..operators.rates import outcome_column, player_rates, rate_columns
from ..session import materialize
from ..sources.tables import read_scouting_targets
from .base import acting_names, classified, competition_event_table, shared_event_table, profile_table, with_minutes
from .minutes import STINTS_SQL


def _events_with_minutes(spark: SparkSession, data_dir: str, features: Sequence[str]) -> DataFrame:
    """Events of players with minutes, with what the ``features`` are counted from."""
    ewm, _ = with_minutes(shared_event_table(spark, data_dir, rate_columns(features)))
    return ewm


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_minutes(shared_event_table(spark, data_dir, ["pass_length"]))[0]


def long_pass_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.95 quantile of pass length over events of players with minutes."""
    return C.long_pass_threshold(_lengths(spark, data_dir))


def approx_long_pass_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same threshold from a mergeable sketch, rank error at most 1 in 10,000."""
    return C.long_pass_threshold(_lengths(spark, data_dir), exact=False)


def classified_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of a player with minutes, with its relabelled type."""
    return classified(_events_with_minutes(spark, data_dir, ["type_pass"])).select("id", F.col("type_class").alias("type_name"))


def _classified_of_type(spark: SparkSession, data_dir: str, type_name: str) -> DataFrame:
    ewm = _events_with_minutes(spark, data_dir, ["type_pass"])
    if type_name == "Pass":
        ewm = classified(ewm)
        label = F.col("type_class")
    elif type_name == "Shot":
        label = C.shot_label()
    else:
        label = C.pressure_label()
    return ewm.where(F.col("type_name") == type_name).select("id", label.alias("type_name"))


def classify_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified_of_type(spark, data_dir, "Pass")


def classify_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified_of_type(spark, data_dir, "Shot")


def classify_pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified_of_type(spark, data_dir, "Pressure")


def link_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of a player with minutes with the xG its goal assist led to."""
    return link_assist_values(_events_with_minutes(spark, data_dir, ["xa"])).select("id", "shot_id", "xa")


def _rates(spark: SparkSession, data_dir: str, features, needs_types: bool = False) -> DataFrame:
    ewm = _events_with_minutes(spark, data_dir, features)
    if needs_types:
        ewm = classified(ewm)
    return player_rates(ewm, list(features)).select("player_id", *features)


def event_type_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, [f"type_{s}" for s in V.EVENT_TYPE_SLUGS], needs_types=True)


def shot_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, [outcome_column(o) for o in V.SHOT_OUTCOMES])


def shot_body_part_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, [c for _, c in V.SHOT_BODY_PARTS])


def pass_height_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, [c for _, c in V.PASS_HEIGHTS])


def pass_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, [f"pass_{f}" for f in V.PASS_FLAGS])


def dribble_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, [f"dribble_{f}" for f in V.DRIBBLE_FLAGS])


def shot_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, [f"shot_{f}" for f in V.SHOT_FLAGS])


def shot_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, ["shots"])


def completed_dribble_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, ["completed_dribbles"])


def xg_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, ["xg"])


def non_penalty_xg_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, ["npxg"])


def xa_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir, ["xa"])


def attacker_npxg_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` attackers by non-penalty xG per 90, ties by player id."""
    events = shared_event_table(spark, data_dir, rate_columns(["npxg"]))
    ewm, totals = with_minutes(events)
    rates = player_rates(ewm, ["npxg"]).join(totals.select("player_id", "player_name"), "player_id", "left")
    # A top-k report: the window keeps ``top`` rows per partition before its single-partition sort.
    w = Window.orderBy(F.col("npxg").desc(), F.col("player_id"))
    ranked = rates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(F.col("rank").cast("int"), "player_id", "player_name", "total_minutes", "npxg")


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form profiles: one row per attacker and feature."""
    return profiles_long(profile_table(spark, data_dir))


def player_profiles_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form profiles with every step, threshold and minutes included, run per season."""
    return profiles_long(profile_table(spark, data_dir, by=["season_id"]), by=["season_id"])


def feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of seasons and feature: how far the values of players with a profile in both go together."""
    wide = profile_table(spark, data_dir, by=["season_id"])
    values = materialize(to_long(wide, V.PROFILE_FEATURES, ["season_id", "player_id"]), "season-profiles")
    return season_correlations(values)


def season_correlations(values: DataFrame) -> DataFrame:
    """Per pair of seasons and feature of ``values`` (``season_id``, ``player_id``, ``feature``, ``value``): players in both, and the correlation of their values, null where one season's are all equal."""
    later = values.toDF("season_b", "player_id", "feature", "b")
    both = values.toDF("season_a", "player_id", "feature", "a").join(later, ["player_id", "feature"]).where("season_a < season_b")
    # ``corr`` would divide by the spread before any condition on it is looked at.
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b")) & (spread > 0)
    return both.groupBy("season_a", "season_b", "feature").agg(
        F.count("*").alias("n_players"), F.when(varies, F.covar_pop("a", "b") / spread).alias("correlation")
    )


def select_features(spark: SparkSession, data_dir: str, feature_set: str = "pca") -> DataFrame:
    return select_feature_set(profile_table(spark, data_dir), feature_set)


def shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each scout request, the named player's minutes, goals, goal assists, xG and xA per 90."""
    wide = profile_table(spark, data_dir, features=["goals", "pass_goal_assist", "xg", "xa"])
    matched = match_requests(read_scouting_targets(spark, data_dir), acting_names(competition_event_table(spark, data_dir)))
    return matched.join(wide.drop("player_name"), "player_id", "inner").select(
        "request_id",
        "player_id",
        F.col("request_name").alias("player_name"),
        "total_minutes",
        "goals",
        "pass_goal_assist",
        "xg",
        "xa",
    )


# Reference SQL of the rate and profile queries.
ATTACKING_SQL = ", ".join(f"'{p}'" for p in V.ATTACKING_POSITIONS)

ATTACKER_SQL = f"position.name IN ({ATTACKING_SQL})"


def classified_sql(source: str = "ewm", kept: str = ATTACKER_SQL) -> str:
    """Common tables up to ``att``: the events of ``source`` that satisfy ``kept``, with their class and xA."""
    return (
        STINTS_SQL
        + f""",
ewm AS (SELECT ev.*, t.total_minutes FROM ev JOIN totals t ON t.player_id = ev.player.id),
th AS (SELECT quantile_cont(pass.length, 0.95) AS t FROM ewm),
cls AS (
  SELECT s.*, CASE
    WHEN type.name = 'Pass' THEN CASE
      WHEN (pass.length >= th.t) IS NULL THEN NULL
      WHEN pass.length >= th.t THEN 'Long.Pass'
      WHEN (pass.end_location[1] >= 102 AND pass.end_location[2] > 18 AND pass.end_location[2] < 62) IS NULL THEN NULL
      WHEN pass.end_location[1] >= 102 AND pass.end_location[2] > 18 AND pass.end_location[2] < 62 THEN 'Pass.into.Box'
      WHEN (pass.end_location[1] > 80) IS NULL THEN NULL
      WHEN pass.end_location[1] > 80 THEN 'Pass.into.Finalthird'
      ELSE 'Pass' END
    WHEN type.name = 'Shot' THEN CASE
      WHEN (location[1] >= 102 AND location[2] > 18 AND location[2] < 62) IS NULL THEN NULL
      WHEN location[1] >= 102 AND location[2] > 18 AND location[2] < 62 THEN 'Shot.in.box'
      ELSE 'Shot.outside.box' END
    WHEN type.name = 'Pressure' THEN CASE
      WHEN location[1] IS NULL THEN NULL
      WHEN location[1] <= 40 THEN 'Low.Pressure'
      WHEN location[1] <= 80 THEN 'Middle.Pressure'
      ELSE 'High.Pressure' END
    ELSE type.name END AS type_class
  FROM {source} s, th
),
att AS (
  SELECT cls.*, regexp_replace(regexp_replace(lower(type_class), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS type_slug,
    CASE WHEN pass.goal_assist IS NOT NULL
      THEN coalesce((SELECT s.shot.statsbomb_xg FROM {source} s WHERE s.id = cls.pass.assisted_shot_id), 0) END AS xa
  FROM cls WHERE {kept}
)"""
    )


CLASSIFIED_SQL = classified_sql()


def _rate_sql(count_exprs: dict[str, str]) -> str:
    rates = ",\n  ".join(
        f"CASE WHEN max(total_minutes) = 0 THEN 0.0 ELSE ({expr}) / max(total_minutes) * 90 END AS {name}"
        for name, expr in count_exprs.items()
    )
    return CLASSIFIED_SQL + f"\nSELECT player.id AS player_id,\n  {rates}\nFROM att GROUP BY player.id"


def _count(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


FEATURE_SQL = {
    **{f"type_{s}": _count(f"type_slug = '{s}'") for s in V.EVENT_TYPE_SLUGS},
    "completed_dribbles": _count("dribble.outcome.name = 'Complete'"),
    **{f"dribble_{f}": _count(f"dribble.{f}") for f in V.DRIBBLE_FLAGS},
    **{col: _count(f"pass.height.name = '{name}'") for name, col in V.PASS_HEIGHTS},
    **{f"pass_{f}": _count(f"pass.{f}") for f in V.PASS_FLAGS},
    "shots": _count("shot.body_part.name IS NOT NULL"),
    **{f"shot_{f}": _count(f"shot.{f}") for f in V.SHOT_FLAGS},
    **{col: _count(f"shot.body_part.name = '{name}'") for name, col in V.SHOT_BODY_PARTS},
    "goals": _count("shot.outcome.name = 'Goal'"),
    **{outcome_column(o): _count(f"shot.outcome.name = '{o}'") for o in V.SHOT_OUTCOMES},
    "xa": "coalesce(sum(xa), 0)",
    "xg": "coalesce(sum(shot.statsbomb_xg), 0)",
    "npxg": "coalesce(sum(shot.statsbomb_xg) FILTER (WHERE shot.type.name <> 'Penalty'), 0)",
}

LONG_PASS_THRESHOLD_SQL = CLASSIFIED_SQL + "\nSELECT t AS threshold FROM th"
CLASSIFIED_EVENT_TYPES_SQL = CLASSIFIED_SQL + "\nSELECT id, type_class AS type_name FROM cls"
CLASSIFY_PASSES_SQL = CLASSIFIED_SQL + "\nSELECT id, type_class AS type_name FROM cls WHERE type.name = 'Pass'"
CLASSIFY_SHOTS_SQL = CLASSIFIED_SQL + "\nSELECT id, type_class AS type_name FROM cls WHERE type.name = 'Shot'"
CLASSIFY_PRESSURES_SQL = CLASSIFIED_SQL + "\nSELECT id, type_class AS type_name FROM cls WHERE type.name = 'Pressure'"
LINK_ASSISTS_SQL = (
    CLASSIFIED_SQL
    + """
SELECT e.id, CASE WHEN e.pass.goal_assist IS NOT NULL THEN s.id END AS shot_id,
  CASE WHEN e.pass.goal_assist IS NOT NULL THEN coalesce(s.shot.statsbomb_xg, 0) ELSE 0 END AS xa
FROM ewm e LEFT JOIN ewm s ON s.id = e.pass.assisted_shot_id AND e.pass.goal_assist IS NOT NULL"""
)


def rate_sql(features) -> str:
    return _rate_sql({f: FEATURE_SQL[f] for f in features})


EVENT_TYPE_RATES_SQL = rate_sql([f"type_{s}" for s in V.EVENT_TYPE_SLUGS])
SHOT_OUTCOME_RATES_SQL = rate_sql([outcome_column(o) for o in V.SHOT_OUTCOMES])
SHOT_BODY_PART_RATES_SQL = rate_sql([c for _, c in V.SHOT_BODY_PARTS])
PASS_HEIGHT_RATES_SQL = rate_sql([c for _, c in V.PASS_HEIGHTS])
PASS_FLAG_RATES_SQL = rate_sql([f"pass_{f}" for f in V.PASS_FLAGS])
DRIBBLE_FLAG_RATES_SQL = rate_sql([f"dribble_{f}" for f in V.DRIBBLE_FLAGS])
SHOT_FLAG_RATES_SQL = rate_sql([f"shot_{f}" for f in V.SHOT_FLAGS])
SHOT_RATE_SQL = rate_sql(["shots"])
COMPLETED_DRIBBLE_RATE_SQL = rate_sql(["completed_dribbles"])
XG_RATE_SQL = rate_sql(["xg"])
NON_PENALTY_XG_RATE_SQL = rate_sql(["npxg"])
XA_RATE_SQL = rate_sql(["xa"])
PROFILE_WIDE_SQL = rate_sql(list(V.PROFILE_FEATURES))
def rate_select(features) -> str:
    return ",\n  ".join(
        f"CASE WHEN max(total_minutes) = 0 THEN 0.0 ELSE ({FEATURE_SQL[f]}) / max(total_minutes) * 90 END AS {f}"
        for f in features
    )


PLAYER_PROFILES_SQL = (
    CLASSIFIED_SQL
    + """,
wide AS (
  SELECT player.id AS player_id,
  """
    + rate_select(V.PROFILE_FEATURES)
    + """
  FROM att GROUP BY player.id
)
SELECT player_id, player_name, total_minutes, feature, value
FROM (SELECT * FROM wide JOIN totals USING (player_id))
UNPIVOT (value FOR feature IN ("""
    + ", ".join(V.PROFILE_FEATURES)
    + "))"
)
ATTACKER_NPXG_LEADERS_SQL = (
    CLASSIFIED_SQL
    + """,
r AS (
  SELECT player.id AS player_id,
    CASE WHEN max(total_minutes) = 0 THEN 0.0 ELSE ("""
    + FEATURE_SQL["npxg"]
    + """) / max(total_minutes) * 90 END AS npxg
  FROM att GROUP BY player.id
)
SELECT CAST(row_number() OVER (ORDER BY npxg DESC, player_id) AS INTEGER) AS rank, r.player_id, t.player_name,
  t.total_minutes, r.npxg
FROM r JOIN totals t USING (player_id)
QUALIFY rank <= 10"""
)
