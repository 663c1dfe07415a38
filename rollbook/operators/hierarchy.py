"""Root resolution for parent-child hierarchies of any depth, including those with cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.joins import SideTable
from rollbook.outputs.scratch import materialize


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given edges from a unique integer ``node`` to its ``parent``.

    A node is a root if its parent is null, unknown or itself. In a cycle, the smallest node is the root.
    The first traversal finds the roots and detects cycles. Each cycle is then broken at its smallest
    node, and only the nodes in or leading into a cycle are traversed again.
    """
    known_nodes = SideTable.measure(
        edges_df.selectExpr("node AS parent", "true AS known")
    )
    flagged_df = known_nodes.join_to(edges_df, ["parent"], spread_by="node")
    paths_df = _run_pointer_doubling(
        materialize(
            flagged_df.selectExpr(
                "node", "if(known AND parent != node, parent, NULL) AS parent"
            )
        )
    )
    broken_cycles_df = paths_df.filter("looped").selectExpr(
        "node", "if(lowest != node, parent, NULL) AS parent"
    )
    resolved_df = paths_df.filter("NOT looped").unionByName(
        _run_pointer_doubling(broken_cycles_df)
    )
    return resolved_df.selectExpr("node", "top AS root", "int(depth) AS depth")


def _run_pointer_doubling(edges_df: DataFrame) -> DataFrame:
    """Advance each node's ``top`` pointer to that ancestor's ``top``, resolving a chain of n in log n iterations.

    ``lowest`` is the smallest node visited on the path. If both halves of a jump have the same one, the
    path has traversed a cycle, and that node is the cycle's minimum. A path is ``done`` once it has
    reached a root or traversed a cycle; further iterations do not change that outcome.
    """
    node_count = edges_df.count()
    paths_df = edges_df.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) AS top",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "parent AS lowest",
        "parent IS NULL AS done",
        "false AS looped",
    )
    while not paths_df.filter("NOT done").isEmpty():
        ancestors_df = paths_df.selectExpr(
            "node AS top",
            *(f"{column} AS next_{column}" for column in paths_df.columns[2:]),
        )
        joined_df = SideTable.of_numbers(ancestors_df, node_count).join_to(
            paths_df, ["top"], spread_by="node", how="inner"
        )
        paths_df = materialize(
            joined_df.selectExpr(
                "node",
                "parent",
                "next_top AS top",
                "depth + next_depth AS depth",
                "least(lowest, next_lowest) AS lowest",
                "next_done OR lowest = next_lowest AS done",
                "next_looped OR (lowest = next_lowest) IS TRUE AS looped",
            )
        )
    return paths_df
