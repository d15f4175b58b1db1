"""Graphs as tables of edges: connected components and PageRank by repeated joins.

Each round's result is written to the shared work folder and read again, so that plans stay short and a lost
executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, root), root being the least node reachable.

    ``edges`` has two columns of the same type; loops and repeated edges do no harm. Nodes without an
    edge are not returned. Each round first links every node's larger neighbours to its least
    neighbour, then its smaller ones, which at least halves long paths; rounds end when the edges form
    stars. A hub's neighbours are spread over tasks: only its minimum is aggregated.
    """
    edges = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stored(edges.where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))


def page_rank(edges: DataFrame, damping: float = 0.85, within: float = 5e-4, most_rounds: int = 200) -> DataFrame:
    """(node, score, links_in) of every node of ``edges`` (source, target), each link once; scores sum to 1.

    A node passes ``damping`` of its score on to its targets in equal parts, or to all nodes if it has none; the
    rest of all scores is dealt out equally. Rounds end once no score moves by more than a small part of itself, so
    small that all further rounds (each moves scores by ``damping`` of the one before) would not add up to ``within``.
    An edge with a null source only names a node.
    """
    links = stored(edges.where("source is not null").distinct(), "page-rank")
    nodes = edges.select(F.explode(F.array("source", "target")).alias("node")).where("node is not null").distinct()
    out = links.groupBy(F.col("source").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    into = links.groupBy(F.col("target").alias("node")).agg(F.count(F.lit(1)).alias("links_in"))
    facts = nodes.join(out, "node", "left").join(into, "node", "left").select("node", "links", F.coalesce("links_in", F.lit(0)).alias("links_in"))
    facts = stored(facts, "page-rank")
    n = facts.count()
    ranks = facts.withColumn("score", F.lit(1.0 / max(n, 1))).withColumn("moved", F.lit(1.0))
    for _ in range(most_rounds if n else 0):
        moved, lost = ranks.agg(F.max("moved"), F.coalesce(F.sum(F.when(F.col("links").isNull(), F.col("score"))), F.lit(0.0))).first()
        if moved < within * (1 - damping):
            break
        share = links.join(ranks.where("links > 0").select(F.col("node").alias("source"), (F.col("score") / F.col("links")).alias("part")), "source")
        got = share.groupBy(F.col("target").alias("node")).agg(F.sum("part").alias("got"))
        score = F.lit((1 - damping) / n + damping * lost / n) + damping * F.coalesce("got", F.lit(0.0))
        after = ranks.join(got, "node", "left").select("node", "links", "links_in", score.alias("score"), F.abs(1 - F.col("score") / score).alias("moved"))
        ranks = stored(after, "page-rank")
    return ranks.select("node", "score", "links_in")
