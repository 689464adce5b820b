"""Parent-child hierarchy traversal to any depth, with cycle detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.scratch import materialize

_HAS_UNVISITED_ANCESTOR = "next IS NOT NULL AND NOT array_contains(chain, next)"


def ancestor_chains(
    tree: DataFrame, node_col: str, parent_col: str, label_col: str
) -> DataFrame:
    """Return each node's `chain` of ids from itself upwards, their `labels`, and `reaches_cycle`.

    A chain ends at a null or unknown parent, or just before a node would repeat. Each iteration
    appends the next ancestor's entire chain (pointer jumping), doubling the chain's length.
    """
    chains = tree.selectExpr(
        node_col,
        f"array({node_col}) AS chain",
        f"array({label_col}) AS labels",
        f"{parent_col} AS next",
    )
    while not chains.filter(_HAS_UNVISITED_ANCESTOR).isEmpty():
        chains = materialize(_double_chains(chains, node_col), "chains")
    return chains.selectExpr(
        node_col, "chain", "labels", "next IS NOT NULL AS reaches_cycle"
    )


def _double_chains(chains: DataFrame, node_col: str) -> DataFrame:
    """Extend each chain with the chain of its next ancestor.

    No new ids follow the first repeat, so deduplicating leaves the prefix before that repeat.
    """
    ancestors = chains.selectExpr(
        f"{node_col} AS next",
        "chain AS chain_above",
        "labels AS labels_above",
        "next AS next_above",
    )
    extended_chain = "array_union(chain, coalesce(chain_above, array()))"
    return chains.join(ancestors, "next", "left").selectExpr(
        node_col,
        f"{extended_chain} AS chain",
        f"slice(concat(labels, coalesce(labels_above, array())), 1, size({extended_chain})) AS labels",
        "next_above AS next",
    )
