"""Connected components of nodes linked through shared keys.

Links are given as memberships (node, key): nodes sharing a key are
connected.  No node pairs are generated, so a key shared by millions of
nodes costs one aggregation row per node, not a quadratic number of edges.
Keys of a single node link nothing and are left out; the others are replaced
by their smallest node, so that the rounds move pairs of ids, not key texts.
Labels propagate over the bipartite node-key graph: each round a key takes
the smallest label of its nodes and each node the smallest label of its
keys.  Labels only decrease, and the loop ends when a round changes none;
the result labels every node with the smallest node id of its component.
Each round also lets a node take its label's own label (pointer jumping),
so long chains converge in far fewer rounds than their length.
Each round's labels are checkpointed to the shared checkpoint folder to cut
the lineage.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def shared_keys(memberships: DataFrame) -> DataFrame:
    """The distinct (node, key) rows of keys with several nodes, each key given as its smallest node.

    Keys with the same smallest node have that node in common, so they may become one.
    """
    links = memberships.distinct()
    shared = links.groupBy("key").agg(F.min("node").alias("root"), F.count("node").alias("n")).where("n > 1")
    return links.join(shared, "key").select("node", F.col("root").alias("key")).distinct()


def connected_components(nodes: DataFrame, memberships: DataFrame,
                         node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) for every node; ``component`` is the smallest node id.

    All nodes of ``memberships`` must be among ``nodes``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    labels = nodes.select(F.col(node).alias("node")).distinct().withColumn("label", F.col("node"))
    links = shared_keys(memberships.select(F.col(node).alias("node"), F.col(key).alias("key"))).checkpoint(eager=True)
    labels = labels.checkpoint(eager=True)
    for rounds in count(1):
        key_min = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        offered = links.join(key_min, "key").groupBy("node").agg(F.min("klabel").alias("offer"))
        hopped = (labels.join(offered, "node", "left")
                  .select("node", "label",
                          F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("hop")))
        # Pointer jumping: a node's label is a node of the same component, so
        # taking that node's label too is safe and halves long chains.
        parents = labels.select(F.col("node").alias("hop"), F.col("label").alias("parent_label"))
        updated = (hopped.join(parents, "hop", "left")
                   .select("node", "label",
                           F.least(F.col("hop"), F.coalesce(F.col("parent_label"), F.col("hop"))).alias("new")))
        updated = updated.checkpoint(eager=True)
        changed = updated.where(F.col("new") < F.col("label")).limit(1).count()
        labels = updated.select("node", F.col("new").alias("label"))
        if changed == 0:
            log.info("connected components converged after %d rounds", rounds)
            return labels.withColumnRenamed("label", "component")
