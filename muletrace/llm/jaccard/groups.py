"""A group in the token-group matrix: the union of its members' tokens and a sparse membership matrix."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa

from muletrace.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from muletrace.llm.jaccard.shingles import ShingleSets, Similarity

GROUP_SCHEMA = (
    "struct<tokens: array<long>, set_ids: array<long>, copies: array<long>, sizes: array<long>,"
    " listed: array<long>, cells: array<int>>"
)
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Group:
    """A group of shingle sets stored as a sparse member-by-token matrix.

    ``tokens`` is the union of the members' tokens, sorted ascending. ``cells`` holds each member's indices into
    ``tokens``, concatenated, and ``listed`` holds the number of indices per member.
    """

    tokens: np.ndarray
    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    listed: np.ndarray
    cells: np.ndarray

    @classmethod
    def of_sets(
        cls, set_ids: np.ndarray, copies: np.ndarray, sets: ShingleSets
    ) -> Group:
        """Build a group from shingle sets, given each set's ID and source row count."""
        unique_tokens, cells = np.unique(sets.tokens, return_inverse=True)
        sizes = np.diff(sets.offsets)
        return cls(unique_tokens, set_ids, copies, sizes, sizes, cells.astype(np.int32))

    @classmethod
    def each_of(cls, column: pa.StructArray) -> Iterator[Group]:
        """Deserialize each row of a ``GROUP_SCHEMA`` column into a group."""
        return (
            cls(*(row[field.name].values.to_numpy() for field in fields(cls)))
            for row in column
        )

    def as_struct(self) -> dict[str, np.ndarray]:
        """Serialize this group to a dict matching ``GROUP_SCHEMA``."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @cached_property
    def owners(self) -> np.ndarray:
        """The member index of each entry in ``cells``."""
        return parent_indices(self.listed)

    def front(self, shared_tokens: np.ndarray) -> tuple[Group, np.ndarray]:
        """Project this group onto the tokens shared with other groups, and return it with each member's proxy ID.

        Equal-sized members that differ only in unshared tokens, such as documents generated from one template,
        have identical links to other groups. They are deduplicated to a single representative, their proxy.
        """
        is_shared = np.isin(self.tokens, shared_tokens, assume_unique=True)
        cell_mask = is_shared[self.cells]
        cells, offsets = (
            lengths_to_offsets(is_shared)[self.cells[cell_mask]],
            lengths_to_offsets(cell_mask)[lengths_to_offsets(self.listed)],
        )
        dedup_keys = zip(
            self.sizes.tolist(),
            (row.tobytes() for row in np.split(cells, offsets[1:-1])),
            strict=True,
        )
        proxy_by_key = {}
        proxies = np.array(
            [
                proxy_by_key.setdefault(key, member)
                for member, key in enumerate(dedup_keys)
            ]
        )

        proxy_idx = np.unique(proxies)
        copies = np.bincount(proxies, self.copies)[proxy_idx].astype(np.int64)
        lengths = np.diff(offsets)[proxy_idx]
        cells = cells[concat_ranges(offsets[proxy_idx], lengths)].astype(np.int32)
        projected = Group(
            self.tokens[is_shared],
            self.set_ids[proxy_idx],
            copies,
            self.sizes[proxy_idx],
            lengths,
            cells,
        )
        return projected, self.set_ids[proxies]

    def part(self, set_ids: np.ndarray) -> tuple[Group, np.ndarray]:
        """Return the subgroup containing ``set_ids`` and the indices of its tokens in this group."""
        members = np.flatnonzero(np.isin(self.set_ids, set_ids))
        member_cells = self.cells[
            concat_ranges(
                lengths_to_offsets(self.listed)[members], self.listed[members]
            )
        ]
        token_idx, cells = np.unique(member_cells, return_inverse=True)
        member_fields = (
            column[members]
            for column in (self.set_ids, self.copies, self.sizes, self.listed)
        )
        return (
            Group(self.tokens[token_idx], *member_fields, cells.astype(np.int32)),
            token_idx,
        )

    def probes(
        self, frequencies: np.ndarray, similarity: Similarity
    ) -> dict[str, np.ndarray]:
        """Return the prefix-filter tokens of a group projected by ``front``, given each token's group frequency.

        Tokens are globally ordered, rarest first. Two sets have no overlap before their first common token, so
        the length of a set's suffix from that token bounds the size of any match. For each token, ``reach`` is
        the maximum such bound and ``smallest`` the minimum set size, over the members that can still match.
        """
        cells = self.cells[np.lexsort((frequencies[self.cells], self.owners))]
        size = self.sizes[self.owners]
        suffix_len = self.listed[self.owners] - concat_ranges(0, self.listed)
        in_prefix = similarity.reached(suffix_len, size, suffix_len)
        token_idx, inverse = np.unique(cells[in_prefix], return_inverse=True)
        max_match_size = np.zeros(len(token_idx), np.int64)
        min_size = np.full(len(token_idx), self.sizes.max())
        np.maximum.at(
            max_match_size,
            inverse,
            (100 + similarity.percent) * suffix_len[in_prefix] // similarity.percent
            - size[in_prefix],
        )
        np.minimum.at(min_size, inverse, size[in_prefix])
        return {
            "token": self.tokens[token_idx],
            "smallest": min_size,
            "reach": max_match_size,
        }

    def links_to(self, other: Group, similarity: Similarity) -> dict[str, np.ndarray]:
        """Compare with ``other``, which may be this group, and aggregate the links without enumerating pairs.

        For each linked member, returns its ``set_id``, its number of ``links`` (counting every copy of each
        matching set) and a ``root``: the representative set of its connected component under these links.
        """
        if other is self:
            self_idx = other_idx = np.flatnonzero(np.bincount(self.cells) > 1)
        else:
            _, self_idx, other_idx = np.intersect1d(
                self.tokens, other.tokens, assume_unique=True, return_indices=True
            )
        queries = self.qualifying(self_idx, other, similarity)
        targets = other.qualifying(other_idx, self, similarity)

        overlap = np.zeros((len(queries), len(targets)), np.int64)
        if overlap.size:
            for left, right in zip(
                self._blocks(queries, self_idx),
                other._blocks(targets, other_idx),
                strict=True,
            ):
                overlap += (left @ right.T).astype(np.int64)
        adjacency = similarity.reached(
            overlap, self.sizes[queries, None], other.sizes[targets]
        )
        if other is self:
            np.fill_diagonal(adjacency, False)
        link_counts = np.append(
            adjacency @ other.copies[targets], self.copies[queries] @ adjacency
        )

        set_ids = np.append(self.set_ids[queries], other.set_ids[targets])
        linked_idx = np.flatnonzero(
            link_counts[: len(queries)] if other is self else link_counts
        )
        roots = _label_components(adjacency, 0 if other is self else len(queries))
        return {
            "set_id": set_ids[linked_idx],
            "root": set_ids[roots[linked_idx]],
            "links": link_counts[linked_idx],
        }

    def qualifying(
        self, shared_idx: np.ndarray, other: Group, similarity: Similarity
    ) -> np.ndarray:
        """Return the indices of members that could match a set in ``other``, given the shared token indices.

        A member's overlap with a group's token union is an upper bound on its overlap with any set in that group.
        """
        is_shared = np.zeros(len(self.tokens), bool)
        is_shared[shared_idx] = True
        max_overlap = list_sums(is_shared[self.cells], lengths_to_offsets(self.listed))
        return np.flatnonzero(
            similarity.reached(
                max_overlap, self.sizes, np.maximum(max_overlap, other.sizes.min())
            )
        )

    def _blocks(
        self, members: np.ndarray, token_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the binary matrix of the given members and tokens in size-bounded column batches."""
        row_map = np.full(len(self.sizes), -1)
        column_map = np.full(len(self.tokens), -1)
        row_map[members], column_map[token_idx] = np.arange(len(members)), np.arange(
            len(token_idx)
        )
        rows = row_map[self.owners]
        columns = column_map[self.cells]
        cell_idx = np.flatnonzero((rows >= 0) & (columns >= 0))
        cell_idx = cell_idx[
            np.argsort(columns[cell_idx] // _COLUMN_BATCH_SIZE, kind="stable")
        ]
        starts = np.arange(0, len(token_idx), _COLUMN_BATCH_SIZE)
        batches = np.split(
            cell_idx,
            np.searchsorted(
                columns[cell_idx] // _COLUMN_BATCH_SIZE, np.arange(1, len(starts))
            ),
        )
        for start, batch in zip(starts, batches, strict=True):
            block = np.zeros(
                (len(members), min(_COLUMN_BATCH_SIZE, len(token_idx) - start)),
                np.float32,
            )
            block[rows[batch], columns[batch] - start] = 1
            yield block


def _label_components(adjacency: np.ndarray, col_offset: int) -> np.ndarray:
    """Label each node with its component's minimum node ID. Row IDs start at 0 and column IDs at ``col_offset``."""
    root = np.arange(sum(adjacency.shape))
    while adjacency.any():
        # Merge one remaining edge per row and column at a time to avoid building a dense matrix's full edge list.
        rows = np.flatnonzero(adjacency.any(axis=1))
        columns = np.flatnonzero(adjacency.any(axis=0))
        src_roots = root[np.append(rows, adjacency.argmax(axis=0)[columns])]
        dst_roots = root[
            np.append(adjacency.argmax(axis=1)[rows], columns) + col_offset
        ]
        np.minimum.at(
            root, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (root != root[root]).any():
            root = root[root]
        adjacency = adjacency & (
            root[: len(adjacency), None]
            != root[col_offset : col_offset + adjacency.shape[1]]
        )
    return root
