"""Connected components, and the groups of accounts that share creative assets.

Components are found by alternating two steps over the edges: every node links
its larger neighbours to its smallest one, then its smaller neighbours. Each
round halves the distance to the smallest node, so long chains take few rounds;
every step is an aggregate and a join, and each round's edges are checkpointed
to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.session import checkpoint_root


def shared_memberships(asset: DataFrame) -> DataFrame:
    """Distinct (account, asset) for assets listed under two or more accounts."""
    pairs = asset.select("account_id", "asset_id").distinct()
    shared = (pairs.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= 2).select("asset_id"))
    return pairs.join(shared, "asset_id", "left_semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, longs): the
    smallest node that links reach. Runs until nothing changes."""
    checkpoint_root(edges.sparkSession)
    edges = edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    last = None
    while True:
        # every node's smallest neighbour, or the node itself
        ends = edges.select(F.inline(F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        low = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (edges.toDF("b", "a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (large.join(low, "a")
                 .select(F.inline(F.array(F.struct("a", F.col("low").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                 .filter("a != b").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == last:
            break
        last = state
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())


def shared_asset_account_groups(asset: DataFrame) -> DataFrame:
    """Accounts in components of two or more, with component id and size and shared assets."""
    members = shared_memberships(asset)
    first = members.groupBy("asset_id").agg(F.min("account_id").alias("first"))
    labels = connected_components(
        members.join(first, "asset_id").select(F.col("account_id").alias("a"), F.col("first").alias("b"))
    ).toDF("account_id", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    shared = members.groupBy("account_id").agg(F.count(F.lit(1)).alias("shared_assets"))
    return (labels.join(sizes, "label").join(shared, "account_id")
            .filter(F.col("group_size") >= 2)
            .select("account_id", F.col("label").alias("group_id"), "group_size",
                    "shared_assets"))
