"""Declared schemas of the delivered tables.

Events are always read with these schemas, never inferred, so a new or
missing field in a delivery cannot shift or retype columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _ref(id_type=IntegerType()) -> StructType:
    """The provider's ``{id, name}`` pair."""
    return StructType([StructField("id", id_type), StructField("name", StringType())])


_COORDS = ArrayType(DoubleType())

LINEUP_ENTRY = StructType(
    [
        StructField("player", _ref(LongType())),
        StructField("position", _ref()),
        StructField("jersey_number", IntegerType()),
    ]
)

PASS = StructType(
    [
        StructField("recipient", _ref(LongType())),
        StructField("length", DoubleType()),
        StructField("angle", DoubleType()),
        StructField("height", _ref()),
        StructField("end_location", _COORDS),
        StructField("assisted_shot_id", StringType()),
        StructField("body_part", _ref()),
        StructField("type", _ref()),
        StructField("outcome", _ref()),
    ]
    + [
        StructField(flag, BooleanType())
        for flag in (
            "switch",
            "aerial_won",
            "cross",
            "miscommunication",
            "through_ball",
            "cut_back",
            "backheel",
            "deflected",
            "shot_assist",
            "goal_assist",
        )
    ]
)

SHOT = StructType(
    [
        StructField("statsbomb_xg", DoubleType()),
        StructField("end_location", _COORDS),
        StructField("outcome", _ref()),
        StructField("type", _ref()),
        StructField("body_part", _ref()),
        StructField("technique", _ref()),
        StructField("key_pass_id", StringType()),
    ]
    + [
        StructField(flag, BooleanType())
        for flag in ("follows_dribble", "open_goal", "first_time", "aerial_won", "deflected", "one_on_one")
    ]
)

DRIBBLE = StructType(
    [
        StructField("outcome", _ref()),
        StructField("overrun", BooleanType()),
        StructField("nutmeg", BooleanType()),
        StructField("no_touch", BooleanType()),
    ]
)

MATCH_EVENTS = StructType(
    [
        StructField("id", StringType(), False),
        StructField("match_id", LongType(), False),
        StructField("index", LongType(), False),
        StructField("period", IntegerType(), False),
        StructField("timestamp", StringType(), False),
        StructField("minute", IntegerType(), False),
        StructField("second", IntegerType(), False),
        StructField("type", _ref(), False),
        StructField("possession", IntegerType(), False),
        StructField("possession_team", _ref(LongType()), False),
        StructField("play_pattern", _ref(), False),
        StructField("team", _ref(LongType()), False),
        StructField("player", _ref(LongType())),
        StructField("position", _ref()),
        StructField("location", _COORDS),
        StructField("duration", DoubleType()),
        StructField("under_pressure", BooleanType()),
        StructField("related_events", ArrayType(StringType())),
        StructField(
            "tactics",
            StructType([StructField("formation", IntegerType()), StructField("lineup", ArrayType(LINEUP_ENTRY))]),
        ),
        StructField("pass", PASS),
        StructField("shot", SHOT),
        StructField("dribble", DRIBBLE),
        StructField("carry", StructType([StructField("end_location", _COORDS)])),
        StructField(
            "foul_committed",
            StructType([StructField("card", _ref()), StructField("advantage", BooleanType())]),
        ),
        StructField(
            "substitution",
            StructType([StructField("replacement", _ref(LongType())), StructField("outcome", _ref())]),
        ),
        StructField("ingested_at", TimestampType(), False),
    ]
)

MATCHES = StructType(
    [
        StructField("match_id", LongType(), False),
        StructField("competition_id", LongType(), False),
        StructField("season_id", LongType(), False),
        StructField("match_date", DateType(), False),
        StructField("kick_off", TimestampType(), False),
        StructField("home_team_id", LongType(), False),
        StructField("home_team_name", StringType(), False),
        StructField("away_team_id", LongType(), False),
        StructField("away_team_name", StringType(), False),
        StructField("home_score", IntegerType()),
        StructField("away_score", IntegerType()),
        StructField("match_status", StringType(), False),
        StructField("match_week", IntegerType(), False),
        StructField("stadium_name", StringType()),
        StructField("referee_name", StringType()),
        StructField("last_updated", TimestampType(), False),
    ]
)

COMPETITIONS = StructType(
    [
        StructField("competition_id", LongType(), False),
        StructField("season_id", LongType(), False),
        StructField("country_name", StringType(), False),
        StructField("competition_name", StringType(), False),
        StructField("competition_gender", StringType(), False),
        StructField("season_name", StringType(), False),
        StructField("match_updated", TimestampType(), False),
    ]
)

SCOUTING_TARGETS = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("player_name", StringType(), False),
        StructField("competition_id", LongType()),
        StructField("requested_by", StringType(), False),
        StructField("requested_at", TimestampType(), False),
    ]
)

SCHEMAS = {
    "match_events": MATCH_EVENTS,
    "matches": MATCHES,
    "competitions": COMPETITIONS,
    "scouting_targets": SCOUTING_TARGETS,
}

# Top-level columns of an event row shown in event-table results; the nested
# event-type structs are kept in written tables but left out of these.
EVENT_HEADER_COLUMNS = [
    "id",
    "match_id",
    "index",
    "period",
    "timestamp",
    "minute",
    "second",
    "type",
    "possession",
    "possession_team",
    "play_pattern",
    "team",
    "player",
    "position",
    "location",
    "duration",
    "under_pressure",
    "related_events",
    "ingested_at",
]
