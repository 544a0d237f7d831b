"""Flatten reporting hierarchies, stored as daily adjacency lists, to a fixed depth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode

from tallyhouse.functions.columns import named
from tallyhouse.operators.joins import enrich

NO_PARENT = 0


def with_ancestor_chain(
    nodes: DataFrame, node: str, parent: str, level: str, depth: int
) -> DataFrame:
    """Add ``chain``: the ``(id, level)`` of each node and its ancestors on the same ``dt``.

    The chain starts with the node itself and has at most ``depth`` members. It ends early at a
    root or a missing parent, and a cycle only repeats members. Each self-join doubles the resolved
    length (pointer jumping), so six levels take three joins.
    """
    chains = nodes.select(
        "*",
        *named(
            chain=f"array(named_struct('id', {node}, 'level', {level}))",
            _above=f"nullif({parent}, {NO_PARENT})",
        ),
    )
    for _ in range((depth - 1).bit_length()):
        ancestors = chains.select(
            "dt", *named(_above=node, _upper_chain="chain", _beyond="_above")
        )
        chains = enrich(chains, ancestors, ["dt", "_above"]).select(
            *nodes.columns,
            *named(
                chain="coalesce(concat(chain, _upper_chain), chain)", _above="_beyond"
            ),
        )
    return chains.select(*nodes.columns, F.slice("chain", 1, depth).alias("chain"))


def level_columns(num_levels: int) -> list[Column]:
    """Build ``level_<n>_id`` columns: the nearest member of ``chain`` at each level, or null."""
    template = "get(filter(chain, member -> member.level = {}), 0).id"
    return named(
        **{f"level_{n}_id": template.format(n) for n in range(1, num_levels + 1)}
    )


def explode_chain_ids() -> Column:
    """Explode the ids in ``chain``, deduplicated so that cycles do not cause double counting."""
    return explode(array_distinct("chain.id"))
