"""Connected components of a link table, by contraction.

Each round merges every node into the neighbour (or itself) that comes first
in a random order drawn anew, and carries the links over to the merged nodes.
A constant share of the nodes disappears per round, whatever the shape of the
graph. Each round is a grouped minimum, which combines before its shuffle, and
two joins on node ids; nothing is gathered on the driver or in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.llm.frames import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has two id columns ``a`` and ``b``; repeated links, either
    direction and links of an id with itself are fine, links with a null end
    are ignored. Returns one row ``(id, component_id)`` per id with a link to
    another id; an empty link table gives an empty result. Rounds are written
    below ``folder``.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), folder, "links0")
    merges = []
    while not links.isEmpty():
        k = len(merges)
        order = lambda c: F.struct(F.xxhash64(F.lit(k), c).alias("o"), F.col(c).alias("id"))
        ends = links.select(F.col("a").alias("id"), order("b").alias("to")).union(links.select(F.col("b"), order("a")))
        into = ends.groupBy("id").agg(F.min("to").alias("to")).select("id", F.least("to", order("id"))["id"].alias("to"))
        merges.append(stored(into, folder, f"merge{k}"))
        at = lambda end: merges[k].select(F.col("id").alias(end), F.col("to").alias(f"{end}_to"))
        moved = links.join(at("a"), "a").join(at("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        moved = moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = stored(moved, folder, f"links{k + 1}")
    if not merges:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    found = merges[0].select("id", F.col("to").alias("root"))
    for merge in merges[1:]:
        found = found.join(merge.select(F.col("id").alias("root"), "to"), "root", "left").select("id", F.coalesce("to", "root").alias("root"))
    found = stored(found, folder, "roots")
    return found.join(found.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("id", "component_id")
