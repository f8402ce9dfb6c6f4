"""Task-side construction and comparison of groups of similar token sets.

A set is represented by its ``size`` and the tokens it shares with at least one other set, ordered by ascending
frequency. Its remaining tokens cannot appear in any intersection. Two sets are linked if their Jaccard similarity meets
the threshold: 100 * intersection >= ``threshold_pct`` * union.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from propstar.llm.text_arrays import distinct, concat_ranges

# Limits on members and matrix cells (members * tokens) per group. Single-member groups are exempt from the cell limit.
MAX_MEMBERS = 256
_MAX_CELLS = 1 << 23

_COLUMN_BATCH_SIZE = 1 << 13


class Member(NamedTuple):
    """A document's token set and its currently assigned connected ``component``."""

    doc_id: int
    size: int
    component: int
    tokens: np.ndarray

    def prefix(self, numerator: int, denominator: int) -> np.ndarray:
        """Return the shortest token prefix that must intersect any set containing the given fraction of this one."""
        min_overlap = -(-self.size * numerator // denominator)
        return self.tokens[: max(len(self.tokens) - min_overlap + 1, 0)]


class Group(NamedTuple):
    """Member ids and set sizes, the sorted ``union`` of their tokens, and the member-by-token matrix ``holds``."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    holds: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the group, packing the membership matrix into one bit per cell."""
        return (
            np.concatenate([self.holds.shape, *self[:3]]).tobytes()
            + np.packbits(self.holds).tobytes()
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialise a group written by ``to_bytes``."""
        n_members, n_tokens = np.frombuffer(content, np.int64, 2).tolist()
        header = np.frombuffer(content, np.int64, 2 + 2 * n_members + n_tokens)
        bits = np.unpackbits(
            np.frombuffer(content, np.uint8, offset=header.nbytes),
            count=n_members * n_tokens,
        )
        return cls(
            *np.split(header[2:], [n_members, 2 * n_members]),
            bits.view(bool).reshape(n_members, n_tokens)
        )


class Links(NamedTuple):
    """An edge list of document id pairs and their Jaccard similarities."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray

    def spanning(self) -> list[tuple[int, int]]:
        """Return a spanning forest that links each id to the minimum id in its connected component."""
        ids = distinct(np.concatenate([self.left, self.right]))
        left, right, root = (
            np.searchsorted(ids, self.left),
            np.searchsorted(ids, self.right),
            np.arange(len(ids)),
        )
        while not np.array_equal(root[left], root[right]):
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        return [
            (doc_id, root_id)
            for doc_id, root_id in zip(ids.tolist(), ids[root].tolist())
            if doc_id != root_id
        ]


def form_groups(members: Sequence[Member]) -> Iterator[tuple[Sequence[Member], Group]]:
    """Yield (members, group) pairs, recursively halving any group whose membership matrix would be too large."""
    union = distinct(np.concatenate([member.tokens for member in members]))
    if len(members) > 1 and len(members) * len(union) > _MAX_CELLS:
        yield from form_groups(members[: len(members) // 2])
        yield from form_groups(members[len(members) // 2 :])
        return
    membership = np.zeros((len(members), len(union)), bool)
    for row, member in zip(membership, members):
        row[np.searchsorted(union, member.tokens)] = True
    doc_ids, sizes, _, _ = zip(*members)
    yield members, Group(np.array(doc_ids), np.array(sizes), union, membership)


def prefix_index_entries(
    members: Sequence[Member], prefixes: Sequence[np.ndarray], threshold_pct: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct prefix tokens, with the minimum member size and maximum candidate size for each.

    Both sizes are taken over the members whose prefix contains the token. If it is the rarest token two sets share,
    their overlap is limited to the tokens from that position on, which bounds the size of a matching candidate.
    """
    lengths = np.array(list(map(len, prefixes)))
    tokens = np.concatenate(prefixes)
    sizes = np.repeat([member.size for member in members], lengths)
    remaining = np.repeat(
        [len(member.tokens) for member in members], lengths
    ) - concat_ranges(0, lengths)
    size_bounds = (100 + threshold_pct) * remaining // threshold_pct - sizes

    order = np.argsort(tokens)
    unique_tokens = distinct(tokens)
    starts = np.searchsorted(tokens[order], unique_tokens)
    return (
        unique_tokens,
        np.minimum.reduceat(sizes[order], starts),
        np.maximum.reduceat(size_bounds[order], starts),
    )


def links_between(queries: Group, group: Group, threshold_pct: int) -> Links:
    """Return all pairs from ``queries`` and ``group`` that meet the Jaccard threshold, excluding self-matches.

    A query's overlap with the group's token union, together with the smallest member size, gives an upper bound on its
    similarity to any member. Exact similarities are computed only for queries whose bound meets the threshold.
    """
    _, query_cols, group_cols = np.intersect1d(
        queries.union, group.union, assume_unique=True, return_indices=True
    )
    query_matrix = queries.holds[:, query_cols]
    overlap = query_matrix.sum(axis=1)
    is_candidate = 100 * overlap >= threshold_pct * (
        queries.sizes + np.maximum(group.sizes.min() - overlap, 0)
    )
    if not is_candidate.any():
        return Links(queries.doc_ids[:0], group.doc_ids[:0], np.empty(0))

    query_matrix, group_matrix = query_matrix[is_candidate], group.holds[:, group_cols]
    intersections = np.zeros((len(query_matrix), len(group_matrix)), np.int64)
    for start in range(0, len(query_cols), _COLUMN_BATCH_SIZE):
        left, right = (
            matrix[:, start : start + _COLUMN_BATCH_SIZE].astype(np.float32)
            for matrix in (query_matrix, group_matrix)
        )
        intersections += (left @ right.T).astype(np.int64)
    doc_ids = queries.doc_ids[is_candidate, None]
    unions = queries.sizes[is_candidate, None] + group.sizes - intersections
    rows, columns = matches = np.nonzero(
        (100 * intersections >= threshold_pct * unions) & (doc_ids != group.doc_ids)
    )
    return Links(
        doc_ids[rows, 0],
        group.doc_ids[columns],
        intersections[matches] / unions[matches],
    )
