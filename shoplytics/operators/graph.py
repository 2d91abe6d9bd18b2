"""Graph jobs: account rings linked by shared devices, and page importance.

Both iterate joins and aggregations on DataFrames.  Each iteration's
result is materialised with ``checkpoint()`` into the session's checkpoint
folder, which cuts the lineage and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sinks.tables import stored


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are cached first so that writing the checkpoint does not
    compute them a second time.
    """
    _ensure_checkpoint_dir(df)
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        from shoplytics.sinks.tables import work_root

        sc.setCheckpointDir(f"{work_root(df.sparkSession)}/rdd-checkpoints")


def linked_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``: ``(node, component)``.

    The component is its smallest node.  Two steps alternate until the links
    stop changing: every node hands its larger neighbours to the smallest node
    it sees, then every node hands its smaller neighbours to the smallest of
    them.  The rounds grow with the logarithm of the longest chain, and the
    links never outnumber those given.  Links to oneself keep their node; a
    null end is ignored.
    """
    links = edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL")
    alone = links.filter("a = b").select(F.col("a").alias("node")).distinct()
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        links = stored(_to_smallest_below(_to_smallest_above(links)), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    found = stars.unionByName(centres)
    lone = alone.join(found, "node", "left_anti").withColumn("component", F.col("node"))
    return found.unionByName(lone)


def _to_smallest_above(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links run from larger to smaller."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    pairs = links.join(lowest, "a")
    return (
        pairs.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(lowest.select("a", F.col("low").alias("b")))
        .distinct()
    )


def account_components(links: DataFrame) -> DataFrame:
    """Account rings: accounts connected by a chain of shared devices.

    ``links`` holds distinct ``(uid, mid)`` pairs.  Each device links its
    accounts to the smallest of them, so a device shared by very many accounts
    costs one link per account.  Returns every account with its component (the
    smallest uid in text order) and the component's accounts and devices.
    """
    links = stored(links, "account-links")
    smallest = links.groupBy("mid").agg(F.min("uid").alias("b"))
    pairs = links.join(smallest, "mid").select(F.col("uid").alias("a"), "b")
    labels = stored(linked_components(pairs).withColumnRenamed("node", "uid"), "account-components")
    accounts = labels.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    # Every device belongs to one component, that of its smallest account.
    devices = (
        smallest.join(labels, F.col("b") == F.col("uid")).groupBy("component").agg(F.count(F.lit(1)).alias("devices"))
    )
    return labels.join(accounts, "component").join(devices, "component").select(
        "uid", "component", "accounts", "devices"
    )


def page_rank(edges: DataFrame, pages: DataFrame | None = None, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 500) -> DataFrame:
    """PageRank over weighted ``(src, dst, w)`` edges with dangling pages spread evenly.

    ``pages`` may add pages (column ``page``) that no edge leads to or from.

    Solves rank = (1 - d) / N + d * (sum of rank(a) w(a, p) / W(a) + dangling mass / N)
    by power iteration until the L1 change is below ``tol``.  Each round is a
    join of the edge list with the ranks and an aggregation; its result is
    materialised so the next round starts from stored rows.
    """
    edges = materialize(edges)
    linked = edges.select(F.col("src").alias("page")).union(edges.select(F.col("dst").alias("page")))
    pages = materialize((linked.union(pages.select("page")) if pages is not None else linked).distinct())
    n = pages.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    probs = materialize(
        edges.groupBy("src", "dst").agg(F.sum("w").alias("w")).join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    )
    has_out = out_w.select(F.col("src").alias("page"), F.lit(True).alias("has_out"))
    ranks = materialize(pages.withColumn("rank", F.lit(1.0 / n)).join(has_out, "page", "left"))
    for _ in range(max_rounds):
        dangling = ranks.filter(F.col("has_out").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dm"))
        flow = probs.join(ranks.select(F.col("page").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        teleport = F.lit((1 - damping) / n)
        new = materialize(
            ranks.select("page", "has_out", F.col("rank").alias("old"))
            .join(flow.withColumnRenamed("dst", "page"), "page", "left")
            .crossJoin(F.broadcast(dangling))
            .select(
                "page", "has_out", "old",
                (teleport + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("dm") / n)).alias("rank"),
            )
        )
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")
    return ranks.select("page", "rank")
