"""Expected threat: what holding the ball in a zone of the pitch is worth, as a chance that play from there leads to a goal.

The pitch is cut into square cells.  From its cell, an action is a shot, which scores
or not, or a move to another cell, or it fails.  A cell's threat is the share of its
actions that score, and that of the cells its moves end in.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vocabulary import PITCH_LENGTH, PITCH_WIDTH

CELL_SIDE = 10
CELLS_X, CELLS_Y = int(PITCH_LENGTH) // CELL_SIDE, int(PITCH_WIDTH) // CELL_SIDE


def cell_of(point: Column) -> Column:
    """The number of the cell that a point lies in, row by row from the own goal; null unless it is on the pitch."""
    x, y = F.get(point, F.lit(0)), F.get(point, F.lit(1))
    on_pitch = (F.size(point) == 2) & x.between(0, PITCH_LENGTH) & y.between(0, PITCH_WIDTH)
    place = lambda value, cells: F.least(F.floor(value / CELL_SIDE), F.lit(cells - 1))
    return F.when(on_pitch, place(x, CELLS_X) * CELLS_Y + place(y, CELLS_Y)).cast("int")


def actions(events: DataFrame) -> DataFrame:
    """Shots, passes and carries with their cells: ``start``, and ``end`` of completed moves, which must be known."""
    completed = (F.col("type_name") == "Carry") | ((F.col("type_name") == "Pass") & F.col("pass_outcome_name").isNull())
    end = F.when(F.col("type_name") == "Carry", F.col("carry_end_location")).otherwise(F.col("pass_end_location"))
    placed = events.where(F.col("type_name").isin("Shot", "Pass", "Carry")).select(
        "player_id",
        "type_name",
        cell_of(F.col("location")).alias("start"),
        F.when(completed, cell_of(end)).alias("end"),
        completed.alias("moves"),
        F.coalesce((F.col("type_name") == "Shot") & (F.col("shot_outcome_name") == "Goal"), F.lit(False)).alias("scores"),
    )
    return placed.where("start is not null and (not moves or end is not null)")


def solve_threat(total: np.ndarray, goals: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each cell's threat from its number of actions and goals, and of moves to every cell.

    Cells from which no chain of moves leads to a goal are worth nothing.  For the
    others the equations have one solution.
    """
    leads = goals > 0
    while (more := leads | ((moves > 0) & leads).any(axis=1)).sum() > leads.sum():
        leads = more
    at = np.flatnonzero(leads)
    threat = np.zeros(len(total))
    share = moves[np.ix_(at, at)] / total[at, None]
    threat[at] = np.linalg.solve(np.eye(len(at)) - share, goals[at] / total[at])
    return threat


def threat_grid(acts: DataFrame) -> DataFrame:
    """``cell_x``, ``cell_y``, ``actions`` and ``threat`` of every cell.  Spark counts; the counts of pairs of cells are few."""
    cells = CELLS_X * CELLS_Y
    total, goals, moves = np.zeros(cells), np.zeros(cells), np.zeros((cells, cells))
    for r in acts.groupBy("start", "end").agg(F.count("*").alias("n"), F.count_if("scores").alias("goals")).collect():
        total[r["start"]] += r["n"]
        goals[r["start"]] += r["goals"]
        if r["end"] is not None:
            moves[r["start"], r["end"]] += r["n"]
    threat = solve_threat(total, goals, moves)
    rows = [(i // CELLS_Y, i % CELLS_Y, int(total[i]), float(threat[i])) for i in range(cells)]
    return acts.sparkSession.createDataFrame(rows, "cell_x int, cell_y int, actions bigint, threat double")


def added_threat(acts: DataFrame, grid: DataFrame) -> DataFrame:
    """Per player: ``moves``, and the threat that passes and carries add by ending in a better cell, or take away."""
    # The grid has a fixed number of cells.
    worth = F.broadcast(grid.select((F.col("cell_x") * CELLS_Y + F.col("cell_y")).alias("cell"), "threat"))
    moved = (
        acts.where("moves and player_id is not null")
        .join(worth.toDF("start", "before"), "start")
        .join(worth.toDF("end", "after"), "end")
        .withColumn("added", F.col("after") - F.col("before"))
    )
    of_type = lambda name: F.sum(F.when(F.col("type_name") == name, F.col("added")).otherwise(0.0))
    return moved.groupBy("player_id").agg(
        F.count("*").alias("moves"), of_type("Pass").alias("pass_threat"), of_type("Carry").alias("carry_threat")
    )
