"""Group rows that are linked, directly or through others, without meeting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repforge.session import materialize


def shared_key_links(keyed: DataFrame, node: str, keys: list[str]) -> DataFrame:
    """``a, b``: each node linked to the smallest node that has the same keys.

    A key that very many nodes share gives one link for each of them, not one
    for each pair.
    """
    first = keyed.groupBy(*keys).agg(F.min(node).alias("a"))
    return keyed.join(first, keys).where(F.col("a") < F.col(node)).select("a", F.col(node).alias("b"))


def _roots(links: DataFrame) -> DataFrame:
    """``node, root``: nodes with a smaller neighbour, and the node that following smallest neighbours leads to."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "a"))
    hooks = materialize(ends.groupBy("node").agg(F.min("root").alias("root")).where("root < node"), "hooks")
    while True:
        onward = hooks.select(F.col("node").alias("root"), F.col("root").alias("further"))
        hooks = materialize(hooks.join(onward, "root", "left").select(
            "node", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "hooks")
        if not hooks.where("moved").head(1):
            return hooks.select("node", "root")
        hooks = hooks.select("node", "root")


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for all linked nodes but the smallest of each group, which is the root.

    Every node follows its smallest neighbour until none is smaller.  The nodes
    found there stand for all that led to them, and the links between them are
    followed in the same way until none is left.  Each time the links shrink,
    and chains are followed in doubling steps, so a long chain takes few rounds.
    Intermediate tables are written to the shared folder.
    """
    links = materialize(links.select("a", "b").distinct(), "links")
    found = None
    while links.head(1):
        roots = _roots(links)
        if found is None:
            found = roots
        else:
            onward = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
            found = found.join(onward, "root", "left").select("node", F.coalesce("further", "root").alias("root")).union(
                roots.join(found.select("node"), "node", "left_anti"))
        found = materialize(found, "groups")
        for end in ("a", "b"):
            to = roots.select(F.col("node").alias(end), F.col("root").alias("_root"))
            links = links.join(to, end, "left").withColumn(end, F.coalesce("_root", end)).select("a", "b")
        links = materialize(links.where("a <> b").distinct(), "links")
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
