"""Connected components of links between integer ids, without gathering them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for every id in ``links(a, b)``; the component is its smallest id.

    Links are rewired towards smaller ids in turns: first each id's larger
    neighbours, then its smaller ones, are tied to the smallest id around.
    After few turns every id hangs on the smallest of its component.  Each
    turn is stored, so its lineage is short and a lost executor costs one turn.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = stored(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(edges.select("b", "b")).distinct()
        state = now
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = edges.join(smallest, "a")
        edges = tied.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest).distinct()
