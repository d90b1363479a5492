"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id that occurs in ``links``.

    Each round links all larger neighbours of an id to its smallest one, then all smaller ones, so
    every component shrinks to a star around its smallest id after few rounds, however long its
    chains are. Only minima are aggregated, so an id with very many links loads no single task.
    Links with a null end are left out; a link from an id to itself gives a component of one."""
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = stage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component-links")
    ids = links.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    edges = links.where("u > v")
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = smallest.where("m < u").select("u", F.col("m").alias("v"))
        large = stage(larger.union(own).where("u > v").distinct(), "component-links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        after = stage(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u > v").distinct(), "component-links")
        # A star forest has one link for each id, and no id is both a centre and a leaf.
        doubled = after.groupBy("u").count().where("count > 1").limit(1).count()
        if not doubled and not after.join(after.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count():
            edges = after
            break
        edges = after
    return ids.join(edges.select(F.col("u").alias("id"), F.col("v").alias("component")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
