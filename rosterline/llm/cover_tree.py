"""Exact maximum inner product search between two blocks of vectors, using dual cover trees.

If queries lie within ``a`` of a centre q, and candidates within ``b`` of a centre c, their scores
are bounded by ``q.c + a|c| + b|q| + ab``. A node pair is pruned when this upper bound is below the
lowest current k-th best score among its queries.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor", 2006, and Curtin and
Ram, "Dual-tree fast exact max-kernel search", 2014.
"""

from dataclasses import dataclass, field

import numpy as np

# Children cover their parent's points at this fraction of its radius. If that needs more than
# MAX_CHILDREN, as in high dimensions, one scale step is spread over several tree levels.
SCALE = 0.5
MAX_CHILDREN = 16

# Nodes with at most this many points are leaves, scored with a single matrix multiplication.
LEAF_POINTS = 128

NO_SCORE = -np.iinfo(np.int64).max

# Relative tolerance added to upper bounds, large enough to cover floating-point rounding error.
_ROUNDING = 1e-9


@dataclass
class Node:
    """A contiguous slice of a tree's points within ``radius`` of one of them, the ``centre``."""

    points: slice
    centre: np.ndarray
    norm: float
    radius: float
    children: list["Node"] = field(default_factory=list)


class CoverTree:
    """A cover tree over integer vectors, stored contiguously by node. Ids must be unique.

    A node's first child inherits its centre. The other centres are chosen by farthest-first
    traversal, so they are separated by more than ``SCALE`` times the parent's radius.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_points: int = LEAF_POINTS
    ):
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        self.root = self._node(slice(0, len(ids)), self.vectors[0].astype(float))
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.radius and node.points.stop - node.points.start > leaf_points:
                node.children = self._split(node)
                stack += node.children

    def _node(self, points: slice, centre: np.ndarray) -> Node:
        radius = np.sqrt(_squared_distances(self.vectors[points], centre).max())
        return Node(points, centre, float(np.linalg.norm(centre)), float(radius))

    def _split(self, node: Node) -> list[Node]:
        points = self.vectors[node.points].astype(float)
        centres = [node.centre]
        assignments = np.zeros(len(points), int)
        min_distances = _squared_distances(points, node.centre)
        while (
            len(centres) < MAX_CHILDREN
            and min_distances.max() > (SCALE * node.radius) ** 2
        ):
            centres.append(points[min_distances.argmax()].copy())
            distances = _squared_distances(points, centres[-1])
            assignments[distances < min_distances] = len(centres) - 1
            min_distances = np.minimum(min_distances, distances)

        child_order = np.argsort(assignments, kind="stable")
        for values in (self.ids, self.vectors):
            values[node.points] = values[node.points][child_order]
        ends = (node.points.start + np.cumsum(np.bincount(assignments))).tolist()
        return list(
            map(self._node, map(slice, [node.points.start, *ends], ends), centres)
        )


class DualTreeSearch:
    """Search for each query's top ``k`` ``scores`` and their ``ids``, stored in query tree order.

    Ties are broken by the smaller id. ``skip_own`` excludes the candidate with the query's own id.
    Unfilled slots hold ``NO_SCORE``. ``scored`` counts the inner products computed.
    """

    def __init__(
        self, queries: CoverTree, candidates: CoverTree, k: int, skip_own: bool
    ):
        self._queries = queries
        self._candidates = candidates
        self._k = k
        self._skip_own = skip_own
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0

        max_norms = [
            np.linalg.norm(tree.vectors, axis=1).max() for tree in (queries, candidates)
        ]
        if np.prod(max_norms) >= 2.0**62:
            raise OverflowError(
                "The inner products of these vectors may not fit 64 bits."
            )
        # float64 is exact for integers up to 2^53, and its matrix multiplication is much faster.
        self._exact_type = np.float64 if np.prod(max_norms) < 2.0**52 else np.int64

        stack = [(np.inf, queries.root, candidates.root)]
        while stack:
            bound, query, candidate = stack.pop()
            if bound < self.scores[query.points, -1].min():
                continue
            if candidate.children and (
                not query.children or candidate.radius >= query.radius
            ):
                pairs = [(query, child) for child in candidate.children]
            elif query.children:
                pairs = [(child, candidate) for child in query.children]
            else:
                self._score(query.points, candidate)
                continue
            stack += sorted(
                ((_bound(*pair), *pair) for pair in pairs), key=lambda entry: entry[0]
            )

    def _score(self, rows: slice, leaf: Node) -> None:
        # Identical vectors are sorted by id, so only the first k + 1 can win a tie.
        eligible = slice(None if leaf.radius else self._k + 1)
        ids = self._candidates.ids[leaf.points][eligible]
        vectors = self._candidates.vectors[leaf.points][eligible].astype(
            self._exact_type
        )
        scores = (
            self._queries.vectors[rows].astype(self._exact_type) @ vectors.T
        ).astype(np.int64)
        self.scored += scores.size
        if self._skip_own:
            scores[self._queries.ids[rows, None] == ids] = NO_SCORE

        update_offsets = np.flatnonzero(scores.max(axis=1) >= self.scores[rows, -1])
        update_rows = rows.start + update_offsets
        all_scores = np.hstack([self.scores[update_rows], scores[update_offsets]])
        all_ids = np.hstack(
            [self.ids[update_rows], np.broadcast_to(ids, (len(update_rows), len(ids)))]
        )
        top_k = np.lexsort((all_ids, -all_scores))[:, : self._k]
        self.scores[update_rows] = np.take_along_axis(all_scores, top_k, axis=1)
        self.ids[update_rows] = np.take_along_axis(all_ids, top_k, axis=1)


def _bound(query: Node, candidate: Node) -> float:
    max_norm_product = (query.norm + query.radius) * (candidate.norm + candidate.radius)
    slack = max_norm_product * (1 + _ROUNDING) - query.norm * candidate.norm
    return float(query.centre.dot(candidate.centre)) + slack


def _squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.einsum("ij,ij->i", differences, differences)
