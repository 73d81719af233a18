"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import stored_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, both long).

    Every round maps each node to its least neighbour and joins what has become
    one node, until no link is left. Ids that are spread at random, such as
    hashes, need few rounds. Repeated links and links to oneself do no harm.
    Joins merge sorted rows, so the driver builds no table to broadcast. Each
    round starts from plain files: a checkpointed table keeps what Spark knows
    about its plan, which would grow several times over with each round.
    """
    def stored(df: DataFrame) -> DataFrame:
        return stored_table(df, "components")

    links = stored(links.where("a <> b").select("a", "b").distinct())
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
        steps.append(step)
        links = stored(links.join(step.select(F.col("node").alias("a"), F.col("component").alias("x")).hint("merge"), "a")
                       .join(step.select(F.col("node").alias("b"), F.col("component").alias("y")).hint("merge"), "b")
                       .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    if not steps:
        return found
    while steps:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("__last"))
        found = (steps.pop().join(later.hint("merge"), "component", "left")
                 .select("node", F.coalesce("__last", "component").alias("component")))
    return stored(found)
