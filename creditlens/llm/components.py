"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``), one root per component.

    Every round merges each node into the neighbour of lowest priority, drawn
    afresh each time, so a constant share of the nodes goes in every round
    whatever the shape of the graph. Only aggregates and joins on node ids run;
    no task ever holds a node's whole neighbourhood. Nodes without a link do
    not appear. Null ends are ignored.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    merges = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(merges))).alias("rank"), F.col(c).alias("node"))
        merge = (both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
                 .select("node", F.least("best", rank("node"))["node"].alias("into")))
        merge = materialize(merge, "merges")
        merges.append(merge)
        links = materialize(
            links.join(merge.toDF("a", "to_a"), "a").join(merge.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merges[-1].toDF("node", "root")
    for merge in reversed(merges[:-1]):
        roots = (merge.join(roots.withColumnRenamed("node", "into"), "into", "left")
                 .select("node", F.coalesce("root", "into").alias("root")))
    return roots
