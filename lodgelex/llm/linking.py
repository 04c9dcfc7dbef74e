"""Link members of candidate groups using a pairwise predicate, without materializing all pairs.

Each task processes tiles, which are whole groups or bounded subsets of them. It compares only
members that are not yet connected, and returns a spanning forest. A group too large for one tile is
hash-partitioned into tiles twice, which connects a large cluster of true duplicates at linear cost.
Only members left outside the group's main component are then compared against the rest, so no link
is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lodgelex.functions.sql import to_aliased_columns
from lodgelex.llm.components import (
    LINKS,
    connected_components,
    merge_roots,
    build_star_edges,
)
from lodgelex.llm.corpus import stage, stage_and_count, stage_and_measure
from lodgelex.llm.words import chunk_by_weight
from lodgelex.operators.joins import salted_join

# Returns which row index pairs ``(left[i], right[i])`` are linked.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Linker:
    """Links the members of candidate groups that satisfy a pairwise predicate.

    ``test_for`` builds the predicate from rows of ``payloads``, which has one row per ``node``.
    ``narrow`` may prune members of large groups that provably have no link to another ``label``.
    """

    payloads: DataFrame
    test_for: Callable[[pa.Table], PairPredicate]
    narrow: Callable[[DataFrame], DataFrame] | None = None

    def components(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the ``connected_components`` of all linked pairs that share a group.

        ``members`` has ``group``, ``node`` and ``weight`` (the fraction of a tile a member fills).
        """
        group_sizes, metrics = stage_and_measure(
            members.groupBy("group")
            .agg(
                *to_aliased_columns({"n": "count(*)", "n_blocks": "ceil(sum(weight))"})
            )
            .filter("n > 1")
            .drop("n"),
            n_blocks="coalesce(max(n_blocks), 0)",
        )
        members = salted_join(members, group_sizes, ["group"], "inner")
        if metrics["n_blocks"] <= 1:
            return connected_components(self._forests(_assign_random_tiles(members)))

        members = stage(members)
        star_edges, n_edges = connected_components(
            self._forests(_assign_random_tiles(members))
        )
        candidates = stage(
            members.filter("n_blocks > 1")
            .join(star_edges, "node", "left")
            .selectExpr("`group`", "node", "weight", "coalesce(root, node) AS label")
        )
        unresolved, n_unresolved = stage_and_count(_find_unresolved_groups(candidates))
        if n_unresolved and self.narrow:
            candidates = stage(
                self.narrow(salted_join(candidates, unresolved, ["group"], "left_semi"))
            )
            unresolved, n_unresolved = stage_and_count(
                _find_unresolved_groups(candidates)
            )
        if not n_unresolved:
            return star_edges, n_edges
        tiles = _build_block_pair_tiles(
            salted_join(candidates, unresolved, ["group"], "inner")
        )
        return connected_components(star_edges.union(self._forests(tiles)))

    def _forests(self, tiles: DataFrame) -> DataFrame:
        build_predicate = self.test_for

        def build_forests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rebatch_by_tile(batches):
                yield _build_spanning_forest(table, build_predicate(table))

        joined = tiles.select("tile", "node", "label", "weight").join(
            self.payloads, "node"
        )
        return (
            joined.repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(build_forests, LINKS)
        )


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign each small group to one tile, and hash-partition large groups twice, independently."""
    return members.withColumn(
        "deal", expr("explode(sequence(0, int(n_blocks > 1)))")
    ).selectExpr(
        "*",
        "xxhash64(`group`, deal, pmod(xxhash64(node, deal), n_blocks)) AS tile",
        "node AS label",
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return groups with multiple labels.

    Each row has the highest-weight label and the block counts for that label and for the rest.
    """
    return (
        members.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            *to_aliased_columns(
                {
                    "n_labels": "count(*)",
                    "main": "max_by(label, (weight, label))",
                    "n_main": "ceil(max(weight))",
                    "n_stray": "greatest(ceil(sum(weight) - max(weight)), 1)",
                }
            )
        )
        .filter("n_labels > 1")
    )


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks, unless both belong to the main component."""
    node_hash = "xxhash64(node)"
    block = f"IF(label = main, n_stray + pmod({node_hash}, n_main), pmod({node_hash}, n_stray))"
    partner_blocks = "explode(sequence(0L, n_stray - 1 + IF(label = main, 0, n_main)))"
    return (
        members.selectExpr("*", f"{block} AS block", f"{partner_blocks} AS partner")
        .filter("block <> partner")
        .withColumn(
            "tile", expr("xxhash64(`group`, array_sort(array(block, partner)))")
        )
    )


def _find_tile_starts(table: pa.Table) -> np.ndarray:
    tiles = table["tile"].to_numpy()
    return np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1]]))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows on tile boundaries, combining small tiles into larger batches."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        starts = _find_tile_starts(table)
        weights = np.add.reduceat(table["weight"].to_numpy(), starts)[:-1]
        for start_idx, end_idx in chunk_by_weight(
            np.ceil(1000 * weights).astype(np.int64), 1000
        ):
            yield table[starts[start_idx] : starts[end_idx]]
        pending_batches = table[starts[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _build_spanning_forest(table: pa.Table, predicate: PairPredicate) -> pa.RecordBatch:
    """Compare rows at increasing offsets in all tiles at once, skipping already connected pairs."""
    bounds = np.append(_find_tile_starts(table), len(table))
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    labels, label_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    active = np.arange(len(table))
    for offset in count(1):
        active = active[active + offset < tile_ends[active]]
        if not len(active):
            break
        left = active[
            roots[label_indices[active]] != roots[label_indices[active + offset]]
        ]
        linked = left[predicate(left, left + offset)]
        roots = merge_roots(
            roots, label_indices[linked], label_indices[linked + offset]
        )
    return build_star_edges(labels, roots)
