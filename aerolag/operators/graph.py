"""Graph algorithms implemented as iterative joins on a ``source`` to ``target`` edge table.

Each algorithm runs until convergence and checkpoints its state to the shared folder, so query
plans stay small and losing an executor only requires recomputing the current step.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.operators.lookup import materialise_lookup
from aerolag.storage.scratch import materialize, materialize_with_metrics, scratch_store

_STEPS_PER_CHECKPOINT = 10
_EDGES_PER_PARTITION = 500_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node`` that appears in ``edges``.

    A node distributes its score to its targets in proportion to ``weight``. A dangling node (zero
    outgoing weight) distributes it across all nodes. Scores sum to 1.

    Ranks are expressed in units of the per-node teleport mass, so an iteration is a plain join with
    no global aggregate. To speed up convergence, ranks are rescaled at each checkpoint so that the
    mass non-dangling nodes lose to damping and dangling nodes equals the teleport mass they gain.
    """
    endpoints = F.array(
        F.struct(F.col("source").alias("node"), "weight"),
        F.struct(F.col("target").alias("node"), F.lit(0).alias("weight")),
    )
    rank = F.col("rank")
    out_weight = F.col("out_weight")
    lost_mass = F.when(out_weight > 0, (1 - damping) * rank).otherwise(rank - 1)
    teleport_mass = F.coalesce(
        F.try_divide(F.sum(lost_mass), F.count_if(out_weight > 0)), F.lit(1.0)
    )
    nodes, metrics = materialize_with_metrics(
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), F.count("*").alias("degree"))
        .withColumn("rank", F.lit(1.0)),
        unit=teleport_mass,
        edges=F.zeroifnull(F.sum("degree")) / 2,
    )
    # A graph that fits in one partition needs no shuffle between iterations.
    num_partitions = int(metrics["edges"] // _EDGES_PER_PARTITION) + 1
    transitions = materialise_lookup(_build_transitions(edges, nodes, damping))

    while True:
        prev_ranks = nodes.select(
            "node", "out_weight", (rank / metrics["unit"]).alias("before")
        )
        ranks = prev_ranks.select("node", F.col("before").alias("rank")).repartition(
            num_partitions, "node"
        )
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = (
                ranks.join(transitions, F.col("node") == F.col("source"))
                .groupBy(F.col("target").alias("node"))
                .agg((1 + F.sum(rank * F.col("share"))).alias("rank"))
            )
        nodes, metrics = materialize_with_metrics(
            ranks.unionByName(prev_ranks, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("rank", "before", "out_weight"))
            ),
            unit=teleport_mass,
            total=F.sum(rank),
            change=F.zeroifnull(F.sum(F.abs(rank - F.col("before"))) / F.sum(rank)),
        )
        if metrics["change"] <= tolerance:
            return nodes.select("node", (rank / metrics["total"]).alias("score"))


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability (``share``) from each source to each target.

    Every node also gets a zero-weight self-loop, so nodes without incoming edges are not dropped.
    """
    edge_transitions = (
        edges.filter(F.col("weight") > 0)
        .join(nodes, F.col("source") == F.col("node"))
        .select("source", "target", damping * F.col("weight") / F.col("out_weight"))
    )
    return edge_transitions.union(nodes.select("node", "node", F.lit(0.0))).toDF(
        "source", "target", "share"
    )


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` and ``hops`` from each ``start`` to every other ``node``.

    Edge ``cost`` must be non-negative. The two minima may come from different paths. Each iteration
    extends only the pairs that improved in the previous iteration.
    """
    edges = materialise_lookup(
        edges.select("source", "target", F.col("cost").alias("edge_cost"))
    )

    def has_improved(column: str) -> Column:
        return ~F.min(column).eqNullSafe(F.min(F.when(F.col("known"), F.col(column))))

    def relax_edges(distances: DataFrame) -> DataFrame:
        candidates = (
            distances.filter("changed")
            .join(edges, F.col("node") == F.col("source"))
            .select(
                "start",
                F.col("target").alias("node"),
                (F.col("cost") + F.col("edge_cost")).alias("cost"),
                (F.col("hops") + 1).alias("hops"),
                F.lit(False).alias("known"),
            )
        )
        return (
            candidates.unionByName(
                distances.drop("changed").withColumn("known", F.lit(True))
            )
            .groupBy("start", "node")
            .agg(
                F.min("cost").alias("cost"),
                F.min("hops").alias("hops"),
                (has_improved("cost") | has_improved("hops")).alias("changed"),
            )
        )

    initial_state = start_nodes.selectExpr(
        "start", "start AS node", "0D AS cost", "0 AS hops"
    )
    return _iterate_until_converged(initial_state, relax_edges).filter(
        F.col("start") != F.col("node")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every ``node`` with the minimum node id in its ``component``, ignoring edge direction.

    Both endpoints of every edge must be in ``nodes``. In each iteration, a node takes the minimum
    label of its neighbours and its parent (the node its label points to), and propagates its label
    to its previous parent. This merges whole subgraphs at once, so even a path graph converges in
    a logarithmic number of iterations.
    """
    directed = edges.select("source", "target")
    undirected = materialize(
        directed.union(directed.select("target", "source")).distinct()
    )

    def propagate_labels(labels: DataFrame) -> DataFrame:
        edges_from_parent = labels.select("component", "node")
        edges_to_prev_parent = labels.filter("changed").select("node", "before")
        candidate_labels = (
            undirected.union(edges_from_parent)
            .union(edges_to_prev_parent)
            .join(labels, F.col("source") == F.col("node"))
            .select(F.col("target").alias("node"), "component")
        )
        current_labels = labels.select(
            "node", "component", F.col("component").alias("before")
        )
        return (
            current_labels.unionByName(candidate_labels, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("component").alias("component"), F.min("before").alias("before"))
            .withColumn("changed", F.col("component") != F.col("before"))
        )

    initial_state = nodes.selectExpr("node", "node AS component", "node AS before")
    return _iterate_until_converged(initial_state, propagate_labels).drop("before")


def _iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until no row is flagged as ``changed``. All rows start out flagged."""
    # Write to a table so the planner sees the actual size. A checkpoint would inherit its plan's
    # size estimate, which every self-join squares until the arithmetic dominates planning time.
    state_table = scratch_store(df.sparkSession, "graph").table("state")
    df = df.withColumn("changed", F.lit(True))
    while True:
        state_table.replace(step(df))
        df = state_table.read()
        if df.filter("changed").isEmpty():
            return df.drop("changed")
