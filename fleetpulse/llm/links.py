"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored
from fleetpulse.operators.vehicles import hot_splits, join_per_vehicle

# Links, or moves of nodes, that one task works on; 16 bytes each.
ROWS_PER_TASK = 250_000


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``): the smallest node reachable.

    In each pass every node moves to its first neighbour, and links are redrawn
    between the places moved to. Odd passes order nodes by id, which folds
    stars at once; even passes order them by a hash that changes with the pass,
    which shortens any chain by a constant part. So passes grow with the
    logarithm of the number of nodes. Links, moves and results stay distributed.
    Each pass leaves fewer links, and so takes fewer tasks.
    """
    current, left = _sized(stored(links.select("a", "b").where("a <> b").distinct()))
    moves: list[DataFrame] = []
    while left:
        order = (lambda node: F.struct(node)) if len(moves) % 2 == 0 else _shuffled(len(moves))
        both = current.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order(F.col("b")).alias("o"), "b")).alias("n"))
        to = F.when(F.col("n.o") < order(F.col("node")), F.col("n.b")).otherwise(F.col("node"))
        moved, _ = _sized(stored(nearest.select("node", to.alias("to"))))
        moves.append(moved)
        from_a = current.join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        redrawn = from_a.join(moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        redrawn = redrawn.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        current, left = _sized(stored(redrawn.distinct()))
    if not moves:
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    placed = moves[0]
    for moved in moves[1:]:
        step = moved.select(F.col("node").alias("to"), F.col("to").alias("next"))
        placed = placed.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    placed, _ = _sized(stored(placed))
    names, _ = _sized(stored(placed.groupBy("to").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("_rows"))))
    named = join_per_vehicle(placed, names.select("to", "component"), hot_splits(names, "to"), "to", "node")
    return named.select("node", "component")


def _sized(table: DataFrame) -> tuple[DataFrame, int]:
    """``table`` in as many partitions as its rows need, and their number. Tables of one partition are joined without an exchange."""
    rows = table.count()
    return table.coalesce(max(1, -(-rows // ROWS_PER_TASK))), rows


def _shuffled(number: int):
    def order(node: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(number), node), node)

    return order
