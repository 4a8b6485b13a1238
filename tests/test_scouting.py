"""Partners in other competitions and within a season, against plain Python over the profiles; starters without a line-up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from stylescout.operators.minutes import recovered_starters
from stylescout.operators.names import fold


def test_starters_of_a_team_without_line_up(spark):
    # Made-up match: team 1 has no line-up, player 11 leaves for 12 at minute 60; team 2 has one.
    rows = [
        (1, 1, 10, "Pass", 5, None, None), (1, 1, 11, "Substitution", 60, 12, None), (1, 1, 12, "Pass", 70, None, None),
        (1, 2, None, "Starting XI", 0, None, [20]), (1, 2, 20, "Pass", 93, None, None), (1, None, 30, "Pass", 1, None, None),
    ]
    columns = "match_id long, team_id long, player_id long, type_name string, minute int, substitution_replacement_id long, tactics_lineup array<int>"
    events = spark.createDataFrame(rows, columns).withColumns({"id": F.lit("e"), "substitution_replacement_name": F.lit("n")})
    assert {tuple(r) for r in recovered_starters(events).collect()} == {(1, 1, 10, 93), (1, 1, 11, 60)}


def test_folded_names():
    assert fold(" Zoé STRASSE\t") == fold("zoé straße") != fold("zoe strasse")
    assert fold(None) is None and fold("a  b") != fold("a b")
