"""Connected components of a link table, without collecting links or nodes.

Every node points to the neighbour (or itself) that comes first in a fixed
pseudo-random order; links are then redrawn between the nodes pointed to. Each
round shrinks every component, a star collapses in at most two, and each round's
pointers are written to the shared folder, so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsieve.llm.frames import land


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b``. Returns ``node`` and ``component`` (its
    smallest node) for every node with a link to another node. Repeated links,
    both directions and self-links are allowed; null ends are ignored."""
    links = land(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct(), "links")
    roots = None
    while not links.isEmpty():
        rank = F.struct(F.xxhash64("other"), F.col("other"))
        pointers = land(
            links.select(F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("other"))
            .unionByName(links.select(F.col("b").alias("node"), F.explode(F.array("a", "b")).alias("other")))
            .groupBy("node").agg(F.min(rank)["other"].alias("to")), "pointers")
        if roots is None:
            roots = pointers.withColumnRenamed("to", "root")
        else:
            roots = land(roots.join(pointers.withColumnRenamed("node", "root"), "root", "left")
                         .select("node", F.coalesce("to", "root").alias("root")), "roots")
        links = land(links.join(pointers.toDF("a", "x"), "a").join(pointers.toDF("b", "y"), "b")
                     .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                     .distinct(), "links")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = land(roots.groupBy("root").agg(F.min("node").alias("component")), "smallest")
    return roots.join(smallest, "root").select("node", "component")
