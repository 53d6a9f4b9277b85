"""Groups of similar shingle sets, with union-based candidate pruning and exact Jaccard verification."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from wardbook.llm.arrays import Ragged, runs
from wardbook.llm.duplicates import summarize_links

TOKEN_GROUP_TYPE = "struct<nodes: array<long>, copies: array<long>, sizes: array<long>, union: array<long>, cells: binary>"

_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class TokenGroup:
    """A sparse member-by-shingle matrix in which member ``rows[i]`` contains shingle ``union[columns[i]]``.

    ``union`` is sorted, and entries are ordered by member. ``sizes`` holds each member's original set size, even
    after irrelevant shingles have been pruned.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_sets(
        cls, nodes: np.ndarray, copies: np.ndarray, shingle_sets: Sequence[np.ndarray]
    ) -> "TokenGroup":
        shingles = Ragged.of_rows(shingle_sets)
        union, columns = np.unique(shingles.values, return_inverse=True)
        return cls(
            nodes,
            copies,
            shingles.lengths,
            union,
            np.repeat(np.arange(len(shingle_sets)), shingles.lengths),
            columns,
        )

    @classmethod
    def of_cell(cls, struct: pa.StructScalar) -> "TokenGroup":
        nodes, copies, sizes, union = (
            struct[name].values.to_numpy()
            for name in ("nodes", "copies", "sizes", "union")
        )
        flat_indices = np.cumsum(
            np.frombuffer(zlib.decompress(struct["cells"].as_py()), np.int64)
        )
        return cls(
            nodes, copies, sizes, union, *np.divmod(flat_indices, max(len(union), 1))
        )

    def to_cell(self) -> pa.Array:
        """Serialize to one ``TOKEN_GROUP_TYPE`` value. The matrix is mostly full, so index deltas compress well."""
        arrays = {
            "nodes": self.nodes,
            "copies": self.copies,
            "sizes": self.sizes,
            "union": self.union,
        }
        deltas = np.diff(self.rows * len(self.union) + self.columns, prepend=0)
        fields = [
            *(Ragged.of_rows([array]).to_lists() for array in arrays.values()),
            pa.array([zlib.compress(deltas, 1)]),
        ]
        return pa.StructArray.from_arrays(fields, [*arrays, "cells"])

    def qualifying(self, shingle_mask: np.ndarray, threshold: Fraction) -> "TokenGroup":
        """Restrict the group to the shingles in ``shingle_mask`` and the members that could still match on them.

        A set's overlap with a union is an upper bound on its overlap with any set in that union. Members whose
        bound is below ``threshold`` times their own size can be pruned without an exact comparison.
        """
        overlap_bounds = np.bincount(
            self.rows[shingle_mask[self.columns]], minlength=len(self.nodes)
        )
        return self._part(
            overlap_bounds >= self._least_overlaps(threshold), shingle_mask
        )

    def only(self, member_mask: np.ndarray) -> "TokenGroup":
        """Return a new group containing only the members selected by ``member_mask``."""
        return self._part(
            member_mask,
            np.bincount(self.columns[member_mask[self.rows]], minlength=len(self.union))
            > 0,
        )

    def reached_from(self, node: int, threshold: Fraction) -> np.ndarray:
        """Return a member mask for the connected component containing ``node`` within this group."""
        linked_nodes, roots, _ = (
            column.to_numpy() for column in self.links_within(threshold).columns
        )
        return np.isin(
            self.nodes,
            [node, *linked_nodes[np.isin(roots, roots[linked_nodes == node])]],
        )

    def largest_partner(self, threshold: Fraction) -> int:
        """Return the maximum size of a set that could match a member, assuming it shares all remaining shingles."""
        shingle_counts = np.bincount(self.rows, minlength=len(self.nodes))
        return int(
            (
                shingle_counts
                + shingle_counts * threshold.denominator // threshold.numerator
                - self.sizes
            ).max()
        )

    def probes(self, frequencies: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the prefix-filter shingles: each member's rarest, one more than it can miss and still match.

        All groups rank shingles in the same order of ``frequencies``, so the rarest shingle shared by two
        matching sets appears in both prefixes.
        """
        rarest_first = np.lexsort((self.columns, frequencies[self.columns], self.rows))
        max_misses = np.bincount(
            self.rows, minlength=len(self.nodes)
        ) - self._least_overlaps(threshold)
        ranks = np.arange(len(self.rows)) - np.searchsorted(self.rows, self.rows)
        prefix_columns = self.columns[rarest_first[ranks <= max_misses[self.rows]]]
        return self.union[np.bincount(prefix_columns, minlength=len(self.union)) > 0]

    def links_within(self, threshold: Fraction) -> pa.Table:
        candidates = self.qualifying(
            np.bincount(self.columns, minlength=len(self.union)) > 1, threshold
        )
        left, right = np.nonzero(
            np.triu(candidates._similar_to(candidates, threshold), 1)
        )
        return summarize_links(candidates.nodes, candidates.copies, left, right)

    def links_with(self, other: "TokenGroup", threshold: Fraction) -> pa.Table:
        """Return the similarity links between two groups, comparing only members that pass the overlap bound."""
        left_group = self.qualifying(
            np.isin(self.union, other.union, assume_unique=True), threshold
        )
        right_group = other.qualifying(
            np.isin(other.union, left_group.union, assume_unique=True), threshold
        )
        left, right = np.nonzero(left_group._similar_to(right_group, threshold))
        nodes = np.append(left_group.nodes, right_group.nodes)
        copies = np.append(left_group.copies, right_group.copies)
        return summarize_links(nodes, copies, left, right + len(left_group.nodes))

    def _part(self, member_mask: np.ndarray, shingle_mask: np.ndarray) -> "TokenGroup":
        entry_mask = member_mask[self.rows] & shingle_mask[self.columns]
        coordinates = (
            np.cumsum(member_mask)[self.rows[entry_mask]] - 1,
            np.cumsum(shingle_mask)[self.columns[entry_mask]] - 1,
        )
        return TokenGroup(
            self.nodes[member_mask],
            self.copies[member_mask],
            self.sizes[member_mask],
            self.union[shingle_mask],
            *coordinates
        )

    def _least_overlaps(self, threshold: Fraction) -> np.ndarray:
        return -(-self.sizes * threshold.numerator // threshold.denominator)

    def _similar_to(self, other: "TokenGroup", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of member pairs meeting the Jaccard threshold. ``other`` must have the same union."""
        overlaps = np.zeros((len(self.nodes), len(other.nodes)), np.int64)
        if overlaps.size:
            left_batches = self._cells_by_band()
            right_batches = other._cells_by_band()
            for batch_id in left_batches.keys() & right_batches.keys():
                overlaps += (
                    self._dense(left_batches[batch_id])
                    @ other._dense(right_batches[batch_id]).T
                ).astype(np.int64)
        union_sizes = self.sizes[:, None] + other.sizes - overlaps
        return overlaps * threshold.denominator >= union_sizes * threshold.numerator

    def _cells_by_band(self) -> dict[int, np.ndarray]:
        batch_ids = self.columns // _COLUMN_BATCH_SIZE
        order = np.argsort(batch_ids, kind="stable")
        return {
            int(batch_ids[order[run.start]]): order[run]
            for run in runs(batch_ids[order])
        }

    def _dense(self, entry_indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros(
            (len(self.nodes), min(len(self.union), _COLUMN_BATCH_SIZE)), np.float32
        )
        matrix[
            self.rows[entry_indices], self.columns[entry_indices] % _COLUMN_BATCH_SIZE
        ] = 1
        return matrix
