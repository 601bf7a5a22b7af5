"""Connected components of a graph of links, by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagewatt.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``key`` -> ``component`` (the smallest key reachable) for every key in ``links`` (a, b, both long).

    In each step a key takes the smallest label among its neighbours, and then that label's own
    label, so long chains shorten by half or better. Steps end when no label changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        seen = both.join(labels, F.col("b") == F.col("key")).groupBy(F.col("a").alias("key")).agg(F.min("component").alias("near"))
        taken = labels.join(seen, "key").select("key", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        taken = stored(taken, "labels-taken")
        if not taken.where("component < before").limit(1).count():
            return labels
        onward = taken.select(F.col("key").alias("component"), F.col("component").alias("further"))
        labels = stored(taken.select("key", "component").join(onward, "component").select("key", F.col("further").alias("component")), "labels")
