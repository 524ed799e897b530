"""Resolve chains and find connected components in a logarithmic number of iterations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.operators.keys import lookup
from eventspans.scratch import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow `edges` (one `target` per `node`) to a terminal node, which has no outgoing edge or points to itself.

    Returns each `node` with its final `target` and the number of `hops`. `done` is false if it leads into a cycle.
    Pointer jumping doubles the distance covered in each iteration. The unresolved node closest to a terminal node
    always resolves in the next iteration, so an iteration that resolves nothing leaves only cycles.
    """
    state = edges.selectExpr(
        "node", "target", "bigint(node <> target) AS hops", "node = target AS done"
    )
    resolved = state.filter("done")
    unresolved = state.filter("NOT done")
    while True:
        next_hops = resolved.union(unresolved).selectExpr(
            "node AS target", "struct(target, hops, done) AS next"
        )
        updated = materialize(
            lookup(unresolved, next_hops, ["target"]).selectExpr(
                "node",
                "coalesce(next.target, target) AS target",
                "hops + coalesce(next.hops, 0) AS hops",
                "coalesce(next.done, true) AS done",
            )
        )
        if not updated.selectExpr("bool_or(done) AND bool_or(NOT done)").first()[0]:
            return resolved.union(updated)
        resolved = resolved.union(updated.filter("done"))
        unresolved = updated.filter("NOT done")


def label_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each row's `node` with the label of its connected component in `edges` (`a`, `b`).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). In each iteration, every node merges into the node
    with the lowest hash among itself and its neighbours. The graph shrinks by a constant fraction each time regardless
    of its shape, and no component is ever collected in one place.
    """
    for iteration in count():
        canonical_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct())
        if edges.isEmpty():
            return rows
        lowest_hash = f"least(struct(xxhash64({iteration}, a), a AS label), struct(xxhash64({iteration}, b), b AS label))"
        labels = (
            edges.selectExpr("explode(array(a, b)) AS node", f"{lowest_hash} AS lowest")
            .groupBy("node")
            .agg(F.expr("min(lowest).label AS _label"))
        )
        rows = _relabel(rows, "node", labels)
        edges = _relabel(_relabel(edges, "a", labels), "b", labels)


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = lookup(rows, labels.withColumnRenamed("node", column), [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
