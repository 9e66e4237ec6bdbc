"""Families of related funds: connected components of the related-fund links.

The graph is built from the ``related_funds`` text of each fund.  Each fund's
list is turned into a star around the smallest id it names (including the fund
itself), which has the same components as linking the fund to every listed id
but needs only one edge per listed id.  Components are then found by rounds of
min-hooking and pointer jumping, entirely in DataFrames; each round's labels are
stored so that lineage stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.sources.storage import stored


def related_fund_ids(funds: DataFrame) -> DataFrame:
    """(fund_id, ids): the integer ids listed in each fund's ``related_funds`` text.

    Pieces are split on commas and trimmed; pieces that are not integers are
    ignored.
    """
    pieces = F.transform(F.split(F.col("related_funds"), ","), lambda p: F.trim(p))
    ints = F.filter(pieces, lambda p: p.rlike(r"^[+-]?[0-9]+$"))
    ids = F.filter(F.transform(ints, lambda p: p.try_cast("bigint")), lambda x: x.isNotNull())
    return funds.select("fund_id", F.coalesce(ids, F.array().cast("array<bigint>")).alias("ids"))


def related_fund_edges(funds: DataFrame) -> DataFrame:
    """Undirected star edges (a, b) with b the smallest id of each fund's list."""
    lists = related_fund_ids(funds).where(F.col("fund_id").isNotNull())
    members = F.array_union(F.array(F.col("fund_id")), F.col("ids"))
    stars = lists.select(F.array_min(members).alias("hub"), F.explode(members).alias("v"))
    return stars.where(F.col("v") != F.col("hub")).select(F.col("v").alias("a"), F.col("hub").alias("b"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has column ``v``; ``edges`` has columns ``a`` and ``b``.  Vertices
    sharing a label form a group.  Each round every group whose edges reach a group
    with a smaller label hooks onto the smallest such label, and hooks onto hooked
    groups are followed one step further, so a chain of groups collapses by halves
    and the rounds grow with the logarithm of the component diameter.

    Each round's tables are stored: a lost executor recomputes at most one round,
    and joins on a label that most vertices share are joins of plain scans, which
    adaptive execution splits.
    """
    both = stored(
        edges.select("a", "b")
        .unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct(),
        "components",
    )
    labels = stored(vertices.select("v").distinct().withColumn("label", F.col("v")), "components")
    while True:
        ends = both.join(labels.select(F.col("v").alias("a"), F.col("label").alias("la")), "a").join(
            labels.select(F.col("v").alias("b"), F.col("label").alias("lb")), "b"
        )
        hooks = stored(
            ends.where(F.col("lb") < F.col("la")).groupBy("la").agg(F.min("lb").alias("hook")), "components"
        )
        if hooks.isEmpty():
            return labels
        onward = hooks.select(F.col("la").alias("hook"), F.col("hook").alias("jump"))
        jumps = hooks.join(onward, "hook", "left").select(
            F.col("la").alias("label"), F.coalesce("jump", "hook").alias("to")
        )
        labels = stored(
            labels.join(jumps, "label", "left").select("v", F.coalesce("to", "label").alias("label")), "components"
        )


def related_fund_components(funds: DataFrame) -> DataFrame:
    """Per fund: the smallest id of its family and the family's size.

    Vertices are all fund ids plus every id any list names; sizes count listed ids
    that are not funds too.
    """
    edges = related_fund_edges(funds)
    vertices = (
        funds.where(F.col("fund_id").isNotNull())
        .select(F.col("fund_id").alias("v"))
        .unionByName(edges.select(F.col("a").alias("v")))
        .unionByName(edges.select(F.col("b").alias("v")))
    )
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        funds.where(F.col("fund_id").isNotNull())
        .select("fund_id")
        .join(labels.withColumnRenamed("v", "fund_id"), "fund_id", "inner")
        .join(sizes, "label", "inner")
        .select("fund_id", F.col("label").alias("component_id"), "component_size")
    )
