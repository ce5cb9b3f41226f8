"""Iterative graph operators on DataFrames: connected components and random-walk scores.

Both run as rounds of joins and aggregations. Every round's result is saved
with a reliable ``checkpoint()`` in the session's checkpoint folder, which
cuts the lineage (plans stay small however many rounds run) and lets a lost
executor be recovered from saved data instead of by replaying all rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.workspace import ensure_checkpoint_dir, scratch_dir


LINKS_PER_TASK = 200_000


def _saved(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Label every node of an undirected link list with the smallest node id it is connected to.

    Alternates two steps until the links stop changing. The large step links
    every neighbour larger than a node to the smallest node around it; the
    small step does the same for the neighbours that are not larger. Every
    component ends as a star around its smallest id, after a number of rounds
    that grows with the logarithm of its size, so long chains finish too.
    There is no limit on rounds. Links to null are ignored and a node linked
    to itself is its own component. Returns ``node, label``.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    # Each link is kept once, from its larger to its smaller end.
    pairs = _saved(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select(F.col("v").alias("node"))).distinct()
    # The links never become many more, so small graphs need few tasks and files in each round.
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, pairs.count() // LINKS_PER_TASK + 1)
    pairs = pairs.where("u <> v").coalesce(tasks)
    before = None
    while True:
        both_ways = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both_ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both_ways.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u")
        small = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", "m"))
        pairs = _saved(small.distinct().coalesce(tasks))
        seen = pairs.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))
        ).first()
        if seen == before:
            break
        before = seen
    return nodes.join(pairs.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("label")
    )


def bipartite_components(links: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Label every ``node`` with the smallest node id connected to it through shared ``group`` values.

    ``links`` has one row per (node, group) link. Nodes of one group are all
    linked to the group's smallest node, so a group costs one link per node.
    Returns ``node, label``.
    """
    rows = links.select(F.col(node).alias("left"), F.col(group).alias("g"))
    first = rows.groupBy("g").agg(F.min("left").alias("right"))
    return connected_components(rows.join(first, "g").select("left", "right")).withColumnRenamed("node", node)


def random_walk_scores(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 400) -> DataFrame:
    """Stationary random-walk scores of an undirected bipartite graph with restarts.

    ``edges`` has ``left, right`` pairs (node ids on the two sides are kept
    apart; repeated pairs count once). The score solves ``s(x) = (1 -
    damping)/N + damping * sum of s(y)/deg(y)`` over neighbours ``y``; scores
    sum to 1. Each round walks from the right side to the left side and back,
    and the rounds stop when a walk changes the right side by less than
    ``tol`` in total. Between rounds the right side is moved by Chebyshev's
    rule instead of to where the walk ended: a walk shrinks an error by a factor
    between 0 and ``damping ** 2``, and knowing these bounds saves two thirds of the rounds.

    Edges are saved once, as pairs of node numbers. Scores reach them by
    shuffle joins, so no side of the graph is ever gathered in one process.
    Returns ``side`` ('left' or 'right'), ``node``, ``degree``, ``score``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    named = _saved(edges.select("left", "right").distinct())
    left, right = (
        _saved(named.groupBy(F.col(side).alias("node")).agg(F.count(F.lit(1)).alias("degree")).withColumn("id", F.monotonically_increasing_id()))
        for side in ("left", "right")
    )
    path = scratch_dir(spark, "walk-edges")
    numbers = [nodes.select(F.col("node").alias(side), F.col("id").alias(f"{side}_id")) for side, nodes in (("left", left), ("right", right))]
    named.join(numbers[0].hint("merge"), "left").join(numbers[1].hint("merge"), "right").select("left_id", "right_id").write.parquet(path)
    numbered = spark.read.parquet(path)
    n, n_edges = left.count() + right.count(), numbered.count()

    def walked(scores: DataFrame, start: str, end: str, nodes: DataFrame) -> DataFrame:
        """``nodes`` with the score that the neighbours' ``scores`` give them."""
        shares = scores.select(F.col("id").alias(start), (F.col("score") / F.col("degree")).alias("share"))
        incoming = numbered.join(shares.hint("shuffle_hash"), start).groupBy(F.col(end).alias("id")).agg(F.sum("share").alias("incoming"))
        score = F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))
        return nodes.join(incoming.hint("shuffle_hash"), "id", "left").withColumn("score", score).drop("incoming")

    # The walk without restarts has scores in proportion to degrees: close to the answer, and they sum to 1.
    first = F.col("degree") / F.lit(2.0 * n_edges)
    now = right.select("id", "node", "degree", first.alias("score"), first.alias("before"))
    largest = damping**2
    stretch, spread, weight = 2 / (2 - largest), largest / (2 - largest), 1.0
    for done in range(1, max_rounds + 1):
        there = walked(now, "right_id", "left_id", left)
        back = walked(there, "left_id", "right_id", now.withColumnRenamed("score", "last"))
        step = F.lit(stretch) * (F.col("score") - F.col("last")) + F.col("last") - F.col("before")
        moved = _saved(
            back.select(
                "id",
                "node",
                "degree",
                (F.col("before") + F.lit(weight) * step).alias("score"),
                F.col("last").alias("before"),
                F.abs(F.col("score") - F.col("last")).alias("change"),
            )
        )
        change = moved.agg(F.sum("change")).first()[0]
        now = moved.drop("change")
        if change is None or change < tol:
            break
        weight = 1 / (1 - spread**2 * weight / (2 if done == 1 else 4))
    else:
        raise RuntimeError(f"scores still change by {change} after {max_rounds} rounds")
    sides = walked(now, "right_id", "left_id", left).withColumn("side", F.lit("left")), now.withColumn("side", F.lit("right"))
    return sides[0].select("side", "node", "degree", "score").unionByName(sides[1].select("side", "node", "degree", "score"))
