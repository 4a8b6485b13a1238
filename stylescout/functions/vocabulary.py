"""Vocabularies and pitch constants of the event format.

All of these are defaults; operators take them as parameters.
"""

from __future__ import annotations

# The competition the analysis studies by default.
DEFAULT_COMPETITION_ID = 37

# Positions counted as attacking: the analysis profiles events made in these slots.
ATTACKING_POSITIONS = (
    "Center Forward",
    "Right Center Forward",
    "Left Center Forward",
    "Right Wing",
    "Left Wing",
    "Center Attacking Midfield",
    "Secondary Striker",
)

GOALKEEPER_POSITION = "Goalkeeper"

# Pitch geometry on the provider's 120 x 80 pitch, attacking towards x = 120:
# thirds end at x = 40 and x = 80, the penalty box starts at x = 102 between y = 18 and y = 62.
PITCH_LENGTH = 120.0
PITCH_WIDTH = 80.0
FIRST_THIRD_END = 40.0
FINAL_THIRD_START = 80.0
BOX_X = 102.0
BOX_Y_LOW = 18.0
BOX_Y_HIGH = 62.0

# Quantile of pass length above which a pass counts as long.
LONG_PASS_QUANTILE = 0.95

# Labels written by the relabelling rules.
LONG_PASS = "Long.Pass"
PASS_INTO_BOX = "Pass.into.Box"
PASS_INTO_FINAL_THIRD = "Pass.into.Finalthird"
SHOT_IN_BOX = "Shot.in.box"
SHOT_OUTSIDE_BOX = "Shot.outside.box"
LOW_PRESSURE = "Low.Pressure"
MIDDLE_PRESSURE = "Middle.Pressure"
HIGH_PRESSURE = "High.Pressure"

# Classified event types that get a rate column, as column-name slugs.
EVENT_TYPE_SLUGS = (
    "pass",
    "long_pass",
    "pass_into_box",
    "pass_into_finalthird",
    "ball_receipt",
    "carry",
    "low_pressure",
    "middle_pressure",
    "high_pressure",
    "ball_recovery",
    "duel",
    "clearance",
    "block",
    "dribble",
    "dribbled_past",
    "miscontrol",
    "shot_in_box",
    "shot_outside_box",
    "dispossessed",
    "foul_committed",
    "foul_won",
    "interception",
    "offside",
    "shield",
    "50_50",
    "error",
    "bad_behaviour",
    "own_goal_against",
    "substitution",
    "goal_keeper",
)

# Shot outcomes of the event format, in the order of their rate columns.
SHOT_OUTCOMES = ("Goal", "Saved", "Off T", "Blocked", "Wayward", "Post", "Saved Off Target", "Saved to Post")

# Shot body parts with a rate column, and their column names.
SHOT_BODY_PARTS = (("Head", "head"), ("Left Foot", "left_foot"), ("Right Foot", "right_foot"))

# Pass heights with a rate column, and their column names.
PASS_HEIGHTS = (("Ground Pass", "ground_pass"), ("High Pass", "high_pass"), ("Low Pass", "low_pass"))

# Boolean pass, shot and dribble flags with a rate column.
PASS_FLAGS = (
    "switch",
    "aerial_won",
    "cross",
    "shot_assist",
    "miscommunication",
    "through_ball",
    "cut_back",
    "backheel",
    "deflected",
    "goal_assist",
)
SHOT_FLAGS = ("follows_dribble", "open_goal", "first_time", "aerial_won", "deflected", "one_on_one")
DRIBBLE_FLAGS = ("overrun", "nutmeg")

# The 60 profile features, in profile order.
PROFILE_FEATURES = (
    tuple(f"type_{slug}" for slug in EVENT_TYPE_SLUGS)
    + ("completed_dribbles", "dribble_overrun", "dribble_nutmeg")
    + tuple(name for _, name in PASS_HEIGHTS)
    + tuple(f"pass_{flag}" for flag in PASS_FLAGS)
    + ("shots",)
    + tuple(f"shot_{flag}" for flag in SHOT_FLAGS)
    + tuple(name for _, name in SHOT_BODY_PARTS)
    + ("goals", "xa", "xg", "npxg")
)

# Features used for clustering (35) and, with eleven more, for the component analysis (46).
CLUSTERING_FEATURES = (
    "type_block",
    "type_clearance",
    "type_foul_committed",
    "type_foul_won",
    "type_interception",
    "type_long_pass",
    "type_middle_pressure",
    "type_offside",
    "type_pass_into_finalthird",
    "type_shield",
    "type_shot_in_box",
    "type_shot_outside_box",
    "completed_dribbles",
    "dribble_nutmeg",
    "ground_pass",
    "high_pass",
    "pass_switch",
    "pass_cross",
    "pass_shot_assist",
    "pass_through_ball",
    "pass_cut_back",
    "pass_backheel",
    "pass_goal_assist",
    "shots",
    "shot_follows_dribble",
    "shot_first_time",
    "shot_aerial_won",
    "shot_one_on_one",
    "head",
    "left_foot",
    "right_foot",
    "goals",
    "xa",
    "xg",
    "npxg",
)
PCA_EXTRA_FEATURES = (
    "type_ball_receipt",
    "type_ball_recovery",
    "type_duel",
    "type_high_pressure",
    "type_low_pressure",
    "type_pass",
    "type_pass_into_box",
    "dribble_overrun",
    "low_pass",
    "pass_aerial_won",
    "shot_open_goal",
)
PCA_FEATURES = CLUSTERING_FEATURES + PCA_EXTRA_FEATURES

FEATURE_SETS = {
    "all": PROFILE_FEATURES,
    "pca": PCA_FEATURES,
    "clustering": CLUSTERING_FEATURES,
}

# Components kept for the varimax rotation and the loading cutoff for salient features.
VARIMAX_COMPONENTS = 13
SALIENT_LOADING = 0.6
