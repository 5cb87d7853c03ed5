"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: Links to a file; more files than that take are slow to write and read.
LINKS_PER_FILE = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (long columns a, b), where
    component is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Both steps
    need only minima per node, which are reduced before the shuffle, so a node
    with very many links does not gather them in one place.  Each pass is
    written to the checkpoint folder, so a lost executor repeats one pass only.
    Links with a null end and links of a node to itself are ignored.
    """
    edges = _tidy(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"),
                               F.isnull("a").alias("x"), F.isnull("b").alias("y"))
                  .where("not x and not y").drop("x", "y"))
    edges, state = _store(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = _tidy(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        parent = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(parent, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, after = _store(_tidy(smaller.union(parent)).coalesce(4 + state[0] // LINKS_PER_FILE))
        if after == state:
            break
        state = after
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()


def _store(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The table written and read back, with a checksum of its rows."""
    kept = materialize(edges, "components")
    row = kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return kept, tuple(row)
