"""Graph jobs on DataFrames: identity components and page-transition PageRank.

Both iterate joins and aggregations over the edge list. Each round's result is
checkpointed to the shared checkpoint folder (cutting lineage, surviving executor
loss), and only a single number per round (labels changed, rank delta) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import SESSION_KEY, param_value
from shoplens.functions.columns import page_location
from shoplens.operators.components import cut, star_components
from shoplens.operators.sequence import HOUR_MICROS, with_previous


def identity_components(events: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Devices linked through shared signed-in customer ids, transitively.

    Device ids are prefixed "0" and customer ids "1", so every component ends as a star around its
    smallest device. Edges are de-duplicated first: a device seen on many rows counts once per
    customer.
    """
    dev = F.col("user_pseudo_id")
    devices = events.where(dev.isNotNull()).select(F.concat(F.lit("0"), dev).alias("node")).distinct()
    edges = star_components(events.where(dev.isNotNull() & F.col("user_id").isNotNull()).select(
        F.concat(F.lit("0"), dev).alias("a"), F.concat(F.lit("1"), F.col("user_id")).alias("b")), max_rounds)
    root_of = edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root"))).distinct()
    nodes = devices.unionByName(edges.select(F.col("b").alias("node"))).distinct()
    labelled = nodes.join(root_of, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))
    sizes = labelled.groupBy("root").agg(
        F.count_if(F.col("node").startswith("0")).alias("devices"),
        F.count_if(F.col("node").startswith("1")).alias("customer_ids"))
    return (labelled.where(F.col("node").startswith("0")).join(sizes, "root")
            .select(F.expr("substring(node, 2)").alias("user_pseudo_id"),
                    F.expr("substring(root, 2)").alias("person_key"),
                    F.col("devices").cast("long").alias("devices"),
                    F.col("customer_ids").cast("long").alias("customer_ids")))


def page_transitions(events: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Weighted page -> next page edges within reported sessions, plus every viewed page.

    Views are ordered by (time, page) per session with the skew-safe two-level ordering,
    so a session with a huge number of views is still spread over its time buckets.
    Returns (src, dst, weight) where dst is NULL for a page that is only a node.
    """
    views = (events.where(F.col("event_name") == "page_view")
             .select("user_pseudo_id", param_value("event_params", SESSION_KEY).alias("sid"),
                     F.col("event_timestamp").alias("ts"), page_location().alias("page"))
             .where(F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull()
                    & F.col("ts").isNotNull() & F.col("page").isNotNull()))
    prev = with_previous(views, ["user_pseudo_id", "sid"], ["ts", "page"], ["page"],
                         F.floor(F.col("ts") / F.lit(bucket_micros)))
    return prev.select(F.col("_prev.page").alias("src"), F.col("page").alias("dst"))


def page_rank(events: DataFrame, damping: float = 0.85, tol: float = 1e-13,
              check_every: int = 10, max_rounds: int = 3000) -> DataFrame:
    """PageRank over the page-transition graph, iterated to its fixed point.

    Out-weights are normalised per page, and a page without out-edges spreads its rank
    evenly over all pages, the same distribution as the random jump. For that case the
    PageRank vector is the L1-normalised solution y of  y = d * P^T y + (1 - d) / n  with
    the dangling rows of P left empty, so each round is one join with the links and one
    aggregation per target page, referencing the previous round only once. Rounds run
    lazily in groups of `check_every` between checkpoints; the L1 change of the last round
    decides convergence (it shrinks by the factor d every round).
    """
    pairs = page_transitions(events)
    edges = pairs.where(F.col("src").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = cut(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    pages = pairs.select(F.col("dst").alias("page")).distinct()
    n = pages.agg(F.count(F.lit(1)).cast("double").alias("n")).withColumn("_k", F.lit(1))
    nodes = cut(pages.withColumn("_k", F.lit(1)).join(F.broadcast(n), "_k")
                 .select("page", ((1 - damping) / F.col("n")).alias("jump")))
    y = cut(nodes.select("page", F.col("jump").alias("y")))

    def step(prev: DataFrame) -> DataFrame:
        contrib = (links.join(prev.select(F.col("page").alias("src"), "y"), "src")
                   .groupBy("dst").agg(F.sum(F.col("y") * F.col("p")).alias("c")))
        return (nodes.join(contrib, F.col("page") == F.col("dst"), "left")
                .select("page", (F.col("jump") + damping * F.coalesce("c", F.lit(0.0))).alias("y")))

    for _ in range(0, max_rounds, check_every):
        before = y
        for _ in range(check_every - 1):
            before = step(before)
        before = cut(before) if check_every > 1 else y
        last = cut(step(before))
        delta = (last.join(before.select("page", F.col("y").alias("y0")), "page")
                 .agg(F.sum(F.abs(F.col("y") - F.col("y0")))).collect()[0][0] or 0.0)
        y = last
        if delta < tol:
            break
    else:
        raise RuntimeError(f"page ranks did not converge in {max_rounds} rounds")
    total = y.agg(F.sum("y").alias("t")).withColumn("_k", F.lit(1))
    return (y.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("page", (F.col("y") / F.col("t")).alias("page_rank")))
