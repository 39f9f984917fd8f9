"""Graph algorithms implemented as iterative joins and aggregations.

Paths are traversed by pointer jumping, so a chain of length n takes about log n passes. Each pass
is materialized, which keeps query plans short and lets a job recover from executor loss. No step
collects a node's neighbours in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.money import sum_or_zero
from wardlake.operators.joins import lookup, lookup_non_null_keys, union_by_name
from wardlake.scratch import materialize, snapshot

# Number of PageRank iterations chained in one query plan before the scores are materialized.
ITERATIONS_PER_PASS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the `source`/`target` edges with the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the number of edges. Self-loops are
    ignored.

    Output columns: node, component.
    """
    high = F.col("high")
    low = F.col("low")
    least = F.col("least")

    def get_min_neighbour(edges_df: DataFrame, key_alias: str) -> DataFrame:
        return edges_df.groupBy(high.alias(key_alias)).agg(F.min(low).alias("least"))

    canonical_edges = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    state = snapshot(canonical_edges.filter(high != low).distinct(), moved=F.count("*"))
    while state.metrics["moved"]:
        large_star = lookup(
            state.rows, get_min_neighbour(state.rows, "low"), ["low"]
        ).select(
            high, F.coalesce(least, low).alias("low"), least.isNotNull().alias("moved")
        )
        small_star = lookup(
            large_star, get_min_neighbour(large_star, "high"), ["high"]
        ).select(
            F.when(low == least, high).otherwise(low).alias("high"),
            least.alias("low"),
            (F.col("moved") | (low != least)).alias("moved"),
        )
        next_edges = small_star.groupBy(high, low).agg(F.max("moved").alias("moved"))
        state = state.advance(next_edges, moved=F.count_if("moved"))
    endpoints = F.explode(F.array(high, low))
    return state.rows.select(endpoints.alias("node"), low.alias("component")).distinct()


def _nullify_unknown_parents(nodes: DataFrame) -> DataFrame:
    """Set `parent` to null where it does not reference an existing node."""
    known_nodes = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("_known")
    )
    joined_df = lookup_non_null_keys(nodes, known_nodes, "parent", spread_by=["node"])
    return joined_df.withColumn(
        "parent", F.when(F.col("_known"), F.col("parent"))
    ).drop("_known")


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each `node` by following `parent` to a node with no known parent.

    Output columns: node, root, depth. `root` and `depth` are null if the path enters a cycle.
    """
    parent, done = F.col("parent"), F.col("done")
    initial_df = _nullify_unknown_parents(nodes.select("node", "parent")).select(
        "node",
        F.coalesce(parent, F.col("node")).alias("root"),
        parent.isNotNull().cast("bigint").alias("depth"),
        parent.isNull().alias("done"),
    )
    state = snapshot(initial_df, open=F.count_if(~done))
    prev_unresolved_count = state.count
    # If a pass resolves no nodes, the remaining ones lead into cycles and have no root.
    while 0 < state.metrics["open"] < prev_unresolved_count:
        prev_unresolved_count = state.metrics["open"]
        ancestors = state.rows.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("ahead"),
        )
        next_df = lookup(state.rows.filter(~done), ancestors, ["root"], "inner").select(
            "node",
            "ahead.root",
            (F.col("depth") + F.col("ahead.depth")).alias("depth"),
            "ahead.done",
        )
        state = state.advance(
            union_by_name([state.rows.filter(done), next_df]), open=F.count_if(~done)
        )
    return state.rows.select(
        "node", *[F.when(done, F.col(name)).alias(name) for name in ("root", "depth")]
    )


def subtree_totals(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum `value_cols` over each `node` and all of its descendants in the `parent` hierarchy.

    After k passes, a node holds the total of the top 2^k levels of its subtree and points to the
    ancestor 2^k levels up, so ancestor-descendant pairs are never enumerated. Nodes in a cycle
    are all reachable from each other and share the same total.
    """
    sums = [F.sum(name).alias(name) for name in value_cols]
    base_df = materialize(
        _nullify_unknown_parents(nodes.select("node", "parent", *value_cols))
    )
    state = snapshot(base_df, receivers=F.count("*"))
    prev_receiver_count = None
    # The set of nodes that still receive contributions shrinks until only cycles remain.
    while state.metrics["receivers"] != prev_receiver_count:
        prev_receiver_count = state.metrics["receivers"]
        children = state.rows.filter(F.col("parent").isNotNull())
        ancestors = children.select(
            F.col("node").alias("parent"), F.col("parent").alias("further")
        )
        joined_df = lookup_non_null_keys(
            state.rows, ancestors, "parent", spread_by=["node"]
        )
        contribs = children.select(
            F.col("parent").alias("node"), *value_cols, F.lit(1).alias("handed")
        )
        next_df = (
            union_by_name([joined_df.select("node", "further", *value_cols), contribs])
            .groupBy("node")
            .agg(
                F.max("further").alias("parent"),
                (F.count("handed") > 0).alias("receives"),
                *sums
            )
        )
        state = state.advance(next_df, receivers=F.count_if("receives"))
        if not state.metrics["receivers"]:
            return state.rows.select("node", *value_cols)

    totals = state.rows.filter(~F.col("receives")).select("node", *value_cols)
    cycle_nodes = base_df.join(state.rows.filter("receives"), "node", "left_semi")
    subtrees = totals.join(base_df.select("node", "parent"), "node")
    return union_by_name(
        [totals, _cycle_totals(materialize(cycle_nodes), subtrees, value_cols)]
    )


def _cycle_totals(
    cycle_nodes: DataFrame, subtrees: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Sum each cycle's own values and the totals of the subtrees directly attached to it."""
    edges = cycle_nodes.select(
        F.col("node").alias("source"), F.col("parent").alias("target")
    )
    cycle_members = cycle_nodes.join(
        connected_components(edges), "node", "left"
    ).select("node", F.coalesce("component", "node").alias("loop"))
    contribs = union_by_name([cycle_nodes, subtrees]).select(
        F.col("parent").alias("node"), *value_cols
    )
    totals_per_cycle = (
        lookup(contribs, cycle_members, ["node"], "inner")
        .groupBy("loop")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
    )
    return lookup(cycle_members, totals_per_cycle, ["loop"]).drop("loop")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct `source`/`target` edges with a `weight`.

    A dangling node (one with no outgoing edges) distributes its score evenly across all nodes.

    Output columns: node, weight_in, weight_out, score.
    """
    edges = materialize(edges)
    endpoints = union_by_name(
        [
            edges.select(
                F.col("target").alias("node"), F.col("weight").alias("weight_in")
            ),
            edges.select(
                F.col("source").alias("node"), F.col("weight").alias("weight_out")
            ),
        ]
    )
    weight_sums = [
        sum_or_zero(name).alias(name) for name in ("weight_in", "weight_out")
    ]
    nodes = snapshot(endpoints.groupBy("node").agg(*weight_sums))
    if not nodes.count:
        return nodes.rows.withColumn("score", F.lit(0.0))

    init_score = F.lit(1 / nodes.count)
    transitions = materialize(
        _build_transitions(edges, nodes.rows, nodes.count, damping)
    )
    hub = nodes.rows.agg(
        (F.count_if(F.col("weight_out") == 0) * init_score).alias("score")
    )
    state = snapshot(
        union_by_name([nodes.rows.select("node", init_score.alias("score")), hub])
    )
    next_score = F.sum(F.col("score") * F.col("share") + F.col("restart")).alias(
        "score"
    )
    for completed in range(0, iterations, ITERATIONS_PER_PASS):
        scores = state.rows
        for _ in range(min(ITERATIONS_PER_PASS, iterations - completed)):
            contribs = lookup(transitions, scores, ["node"], "inner")
            scores = contribs.groupBy(F.col("target").alias("node")).agg(next_score)
        state = state.advance(scores)
    return nodes.rows.join(state.rows, "node")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the `share` of a `node`'s score and the fixed `restart` term sent to each `target`.

    The null node is a virtual hub that tracks the total score of all dangling nodes: it receives
    a copy of their incoming contributions and has an edge to every node. Each iteration then
    takes one join and one aggregation, with no separate job to compute that total.
    """
    is_dangling = (F.col("weight_out") == 0).alias("dead_end")
    targets = nodes.select(F.col("node").alias("target"), is_dangling)
    outgoing_edges = lookup(edges.withColumnRenamed("source", "node"), nodes, ["node"])
    edge_transitions = lookup(outgoing_edges, targets, ["target"]).withColumn(
        "share", damping * F.col("weight") / F.col("weight_out")
    )
    from_hub = targets.withColumns(
        {
            "share": F.lit(damping / node_count),
            "restart": F.lit((1 - damping) / node_count),
        }
    )
    transitions = union_by_name([edge_transitions, from_hub])
    # With no dangling nodes, this gives the hub a zero-weight self-loop, which preserves its row.
    hub_sums = [
        sum_or_zero(F.when(F.col("dead_end"), F.col(name))).alias(name)
        for name in ("share", "restart")
    ]
    to_hub = (
        transitions.filter(F.col("dead_end") | F.isnull("node"))
        .groupBy("node")
        .agg(*hub_sums)
    )
    return union_by_name([transitions, to_hub]).select(
        "node", "target", "share", F.zeroifnull("restart").alias("restart")
    )
