"""Rollout waves: tasks in layers by automation worth and worker resistance.

A task beats another if it is worth at least as much and resisted at most as
much, and one of the two differs.  Its wave is the length of the longest chain
of tasks, each beating the next, that ends with it.

The distinct pairs of scores are dealt to a square grid of tiles, by ranges of
worth (best first) and of resistance (lowest first).  A tile depends only on
tiles above and to the left, so those of one diagonal are solved at the same
time.  What a tile needs from earlier ones is the highest wave for each score
it shares with them, not their tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from math import ceil, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

TILE_PAIRS = 1_000_000
_TILE = "down long, across long, worth double, resistance double, wave long"


def _solve(tile: pd.DataFrame) -> pd.DataFrame:
    """Waves of a tile's pairs; rows that have a wave already stand for pairs of earlier tiles."""
    rows = tile.sort_values(["worth", "resistance"], ascending=[False, True], kind="stable")
    # lowest[w] is the lowest resistance so far at which a chain of w + 1 pairs ends
    lowest: list[float] = []
    waves = []
    for resistance, known in zip(rows["resistance"].tolist(), rows["wave"].tolist(), strict=True):
        longest = bisect_right(lowest, resistance)
        wave = int(known) if known else longest + 1
        if wave > longest:
            lowest[longest:wave] = [resistance] * (wave - longest)
        waves.append(wave)
    new = (rows["wave"] == 0).to_numpy()
    return rows.assign(wave=waves)[new]


def _bounds(pairs: DataFrame, column: str, parts: int) -> list[float]:
    """About ``parts`` - 1 values that cut ``column`` into even ranges."""
    cuts = [i / parts for i in range(1, parts)]
    return sorted(set(pairs.agg(F.percentile_approx(column, cuts)).first()[0])) if cuts else []


def deployment_waves(roi_table: DataFrame, friction_table: DataFrame, tile_pairs: int = TILE_PAIRS) -> DataFrame:
    """``(task_id, roi_index, friction_score, wave)`` of every task that has both scores.

    Worth is compared at six decimals, as ROI tables are exported.  Tasks equal in both scores share a wave.
    ``tile_pairs`` is about how many distinct pairs one task solves; it does not change the result.
    """
    tasks = (
        roi_table.where(F.col("roi_index").isNotNull())
        .join(friction_table.where(F.col("friction_score").isNotNull()).select("task_id", "friction_score"), "task_id")
        .select("task_id", "roi_index", "friction_score", F.round("roi_index", 6).alias("worth"))
    )
    tasks = materialize(tasks, "scored-tasks")
    pairs = materialize(tasks.select("worth", F.col("friction_score").alias("resistance")).distinct(), "score-pairs")
    n = pairs.count()
    # twice as many ranges as even tiles would need, as some tiles hold more than others
    side = 1 if n <= tile_pairs else 2 * ceil(sqrt(n / tile_pairs))
    downs, acrosses = _bounds(pairs, "worth", side), _bounds(pairs, "resistance", side)

    def place(column: str, bounds: list[float]):
        return F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b < F.col(column))).cast("long")

    tiled = pairs.select(
        (F.lit(len(downs)) - place("worth", downs)).alias("down"),
        place("resistance", acrosses).alias("across"),
        "worth",
        "resistance",
        F.lit(0).cast("long").alias("wave"),
    )
    tiled = materialize(tiled, "score-tiles")
    solved = None
    for diagonal in range(len(downs) + len(acrosses) + 1):
        tiles = tiled.where(F.col("down") + F.col("across") == diagonal)
        if solved is not None:
            tiles = tiles.union(_earlier(solved, tiles.select("down", "across").distinct()))
        found = materialize(tiles.groupBy("down", "across").applyInPandas(_solve, _TILE), "wave-tiles")
        solved = found if solved is None else solved.union(found)
    waves = solved.select("worth", F.col("resistance").alias("friction_score"), "wave")
    return tasks.join(waves, ["worth", "friction_score"]).select("task_id", "roi_index", "friction_score", "wave")


def _earlier(solved: DataFrame, tiles: DataFrame) -> DataFrame:
    """For each of ``tiles``, the highest earlier wave by resistance, by worth, and of all that beats the whole tile."""
    t, s = tiles.alias("t"), solved.alias("s")
    best, least = F.lit(float("inf")), F.lit(float("-inf"))
    above = s.groupBy("across", "resistance", "down").agg(F.max("wave").alias("wave")).alias("s")
    left = s.groupBy("down", "worth", "across").agg(F.max("wave").alias("wave")).alias("s")
    whole = s.groupBy("down", "across").agg(F.max("wave").alias("wave")).alias("s")
    same_across = (F.col("s.across") == F.col("t.across")) & (F.col("s.down") < F.col("t.down"))
    same_down = (F.col("s.down") == F.col("t.down")) & (F.col("s.across") < F.col("t.across"))
    both = (F.col("s.down") < F.col("t.down")) & (F.col("s.across") < F.col("t.across"))
    key = [F.col("t.down").alias("down"), F.col("t.across").alias("across")]
    rows = (
        t.join(above, same_across).select(*key, best.alias("worth"), F.col("s.resistance").alias("resistance"), "s.wave"),
        t.join(left, same_down).select(*key, F.col("s.worth").alias("worth"), least.alias("resistance"), "s.wave"),
        t.join(whole, both).select(*key, best.alias("worth"), least.alias("resistance"), "s.wave"),
    )
    together = rows[0].union(rows[1]).union(rows[2])
    return together.groupBy("down", "across", "worth", "resistance").agg(F.max("wave").alias("wave"))
