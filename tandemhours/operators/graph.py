"""Graph algorithms as iterative joins. Edges have the columns ``source`` and ``target``.

Each iteration is materialized in the shared folder, so query plans stay small and losing an
executor recomputes only one iteration. The algorithms run to convergence regardless of path length
and clean up their intermediate results.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from tandemhours.workspace import (
    materialize_and_clean_up,
    materialize,
    materialize_counted,
)

# How often breadth-first search compacts its completed levels into one table and prunes edges.
LEVELS_PER_COMPACTION = 8


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a table with a ``node`` column. Edges are undirected.

    A component is identified by one of its nodes. In each iteration, every node picks the node with
    the smallest hash among itself and its neighbours as its leader, and the graph is contracted to
    the edges between these groups. Reseeding the hash each iteration removes a constant fraction of
    the nodes on average, even from one long chain, so the number of iterations is logarithmic in
    the graph size. See Bögeholz, Brand and Todor,
    "In-database connected component analysis" (2020).
    """
    leaders = materialize_and_clean_up(lambda: _compute_component_leaders(edges))
    return _relabel(nodes.withColumn("component", col("node")), "component", leaders)


def _compute_component_leaders(edges: DataFrame) -> DataFrame:
    """Map each ``member`` that has an edge to its component ID, ``leader``."""
    leader_mappings = []
    edges, edge_count = materialize_counted(_deduplicate_edges(edges))
    while edge_count:
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted = _relabel(_relabel(edges, "source", leaders), "target", leaders)
        edges, edge_count = materialize_counted(_deduplicate_edges(contracted))

    if not leader_mappings:
        return edges.toDF("member", "leader")
    # Compose the mappings starting from the smallest graph, so each table is joined only once.
    resolved = leader_mappings.pop()
    while leader_mappings:
        resolved = _relabel(leader_mappings.pop(), "leader", resolved)
    return resolved


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sql(column: str) -> str:
        return f"xxhash64({column}, 'step {seed}')"

    leader_sql = f"IF({hash_sql('source')} < {hash_sql('target')}, source, target)"
    return (
        edges.selectExpr(
            "explode(array(source, target)) AS member", f"{leader_sql} AS leader"
        )
        .groupBy("member")
        .agg(expr(f"min_by(leader, {hash_sql('leader')}) AS leader"))
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    lookup = leaders.selectExpr(f"member AS {column}", "leader AS _leader")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search along directed edges.

    The search starts from the distinct ``node`` values of ``origins``. It returns one row per
    reachable ``node``, with the minimum ``hops`` from any origin and the smallest ``origin`` at
    that distance. Most nodes are reached in the first few hops, and edges into visited nodes are
    pruned periodically, so later iterations process only the remaining graph.
    """
    return materialize_and_clean_up(lambda: _breadth_first_search(origins, edges))


def _breadth_first_search(origins: DataFrame, edges: DataFrame) -> DataFrame:
    edges = materialize(edges.selectExpr("source", "target AS node").distinct())
    initial_frontier = origins.selectExpr("node", "0L AS hops", "node AS origin")
    frontier, frontier_size = materialize_counted(initial_frontier)
    compacted_levels = []
    recent_levels = frontier
    depth = 0
    while frontier_size:
        if depth % LEVELS_PER_COMPACTION == 1:
            compacted_levels.append(materialize(recent_levels))
            edges = materialize(edges.join(compacted_levels[-1], "node", "left_anti"))
            recent_levels = frontier.limit(0)
        frontier, frontier_size = materialize_counted(
            edges.join(frontier.withColumnRenamed("node", "source"), "source")
            .groupBy("node")
            .agg(expr("min(hops) + 1 AS hops"), expr("min(origin) AS origin"))
            .join(recent_levels, "node", "left_anti")
        )
        recent_levels = recent_levels.unionByName(frontier)
        depth = depth + 1
    return reduce(DataFrame.unionByName, compacted_levels, recent_levels)
