"""Connected components by randomised contraction.

Each iteration labels every node with the lowest-hashing node among itself and its neighbours. Nodes
with the same label are merged, and the edges between them are dropped. A chain shrinks by half per
iteration and a dense cluster collapses at once, so few iterations are needed and their tables keep
shrinking. Every table is written to shared storage, so losing an executor costs at most part of one
iteration.
"""

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.llm.corpus import ScratchWorkspace
from reeltally.operators.joins import salted_join
from reeltally.operators.pieces import CHUNK_COLUMN, Pieces


def connected_components(edges: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list with columns ``a`` and ``b``.

    A component is identified by one of its nodes. Edges are undirected; duplicates, self-loops and
    edges with a null endpoint are ignored. The result is stored in ``scratch``.
    """
    edges = scratch.store(_deduplicate_edges(edges, "a", "b"))
    iterations = []
    while size := edges.count():
        labels = scratch.store_narrow(
            _choose_node_labels(edges, seed=len(iterations)), size
        )
        edges = scratch.store_narrow(_contract_edges(edges, labels, size), size)
        iterations.append((labels, size))
    components, _ = iterations.pop() if iterations else (edges, 0)
    for labels, size in reversed(iterations):
        joined = salted_join(
            labels, components.toDF("name", "later"), ["name"], ["node"], "left"
        )
        components = scratch.store_narrow(
            joined.selectExpr("node", "nvl(later, name) name"), size
        )
    return components.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    non_loop_edges = edges.filter(f"{a} != {b}")
    return non_loop_edges.selectExpr(
        f"least({a}, {b}) AS a", f"greatest({a}, {b}) AS b"
    ).distinct()


def _choose_node_labels(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS name"
    )
    return aggregate(
        candidates, ["node"], f"min_by(name, xxhash64({seed}, name)) AS name"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    relabelled = edges
    for endpoint, other in ("ab", "ba"):
        plan = Pieces.plan(edges, [endpoint], [other], size=size)
        relabelled = plan.join(
            plan.label(relabelled), labels.toDF(endpoint, f"new_{endpoint}")
        ).drop(CHUNK_COLUMN)
    return _deduplicate_edges(relabelled, "new_a", "new_b")
