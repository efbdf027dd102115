"""NumPy kernels that Spark runs on Arrow batches inside its Python workers.

They hold no state between calls and never see more than one batch or one
bounded group, so Spark decides how the work is partitioned and shuffled.

Distances are first computed with the matrix-product identity
``|a-b|^2 = |a|^2 + |b|^2 - 2 a.b`` and then recomputed directly for every
candidate that could be the answer, so ranks and ties follow the exact
squared Euclidean distance and not the rounding of the shortcut.
"""

from __future__ import annotations

import numpy as np

#: Relative slack added to the shortcut distance before the exact recomputation.
_REL_SLACK = 1e-9

#: Distances that a kernel holds at a time (8 MB), however many rows it is given.
HELD = 1 << 20


def row_slices(rows: int, others: int) -> list[slice]:
    """Slices of ``rows`` rows whose distances to ``others`` rows fit ``HELD``."""
    step = max(1, HELD // max(1, others))
    return [slice(start, start + step) for start in range(0, rows, step)]


def stack_vectors(values, dim: int | None = None) -> np.ndarray:
    """A 2-D float64 array from a sequence of equal-length numeric arrays."""
    if len(values) == 0:
        return np.zeros((0, dim or 0), dtype=np.float64)
    return np.asarray(np.stack([np.asarray(v, dtype=np.float64) for v in values]), dtype=np.float64)


def nearest_rows(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the index of the nearest row of ``c`` and its squared distance.

    Ties go to the lower index of ``c``.
    """
    n = x.shape[0]
    if n == 0:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.float64)
    slices = row_slices(n, c.shape[0])
    if len(slices) > 1:
        best, distance = zip(*(nearest_rows(x[part], c) for part in slices))
        return np.concatenate(best), np.concatenate(distance)
    xn = np.einsum("ij,ij->i", x, x)
    cn = np.einsum("ij,ij->i", c, c)
    approx = xn[:, None] + cn[None, :] - 2.0 * (x @ c.T)
    best = np.argmin(approx, axis=1)
    low = approx[np.arange(n), best]
    slack = _REL_SLACK * (xn + cn.max()) + 1e-9
    close = approx <= (low + slack)[:, None]
    many = np.flatnonzero(close.sum(axis=1) > 1)
    for i in many:
        cand = np.flatnonzero(close[i])
        exact = ((c[cand] - x[i]) ** 2).sum(axis=1)
        best[i] = cand[np.argmin(exact)]
    diff = x - c[best]
    return best.astype(np.int32), np.einsum("ij,ij->i", diff, diff)


class WordCells:
    """Many words grouped around some of them, so that most groups can be ruled out for a row.

    A row at distance d from a group's centre is at least d - radius from all words in
    it. Groups that can't hold a word nearer than the best one found are skipped, so the
    answer is that of a full comparison, and only one group's distances are held at a time.
    """

    def __init__(self, words: np.ndarray):
        # Evenly spread rows serve as centres, about as many as words in a group.
        self.centres = words[:: max(1, int(np.sqrt(len(words))))]
        cell, distance = (np.concatenate(c) for c in zip(*(nearest_rows(words[i : i + 4096], self.centres) for i in range(0, len(words), 4096))))
        self.ids = np.argsort(cell, kind="stable")  # ascending within a group, so ties go to the lower id
        self.words = words[self.ids]
        self.edges = np.searchsorted(cell[self.ids], np.arange(len(self.centres) + 1))
        self.radius = np.zeros(len(self.centres))
        np.maximum.at(self.radius, cell, np.sqrt(distance))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same as :func:`nearest_rows` against all words."""
        best, low = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), np.inf)
        squares = (x**2).sum(1)[:, None] + (self.centres**2).sum(1) - 2 * x @ self.centres.T
        away = np.sqrt(np.maximum(squares, 0))
        slack = 1e-6 * (1 + away.max(initial=0))
        least = np.maximum(0, away - self.radius - slack)
        # Every row begins with the group of its nearest centre; most others can then be skipped.
        own = away.argmin(1) if len(x) else np.zeros(0, int)
        for first in (True, False):
            for cell in range(len(self.centres)):
                a, b = self.edges[cell], self.edges[cell + 1]
                rows = np.flatnonzero((own == cell) if first else (own != cell) & (least[:, cell] ** 2 <= low))
                if a == b or not len(rows):
                    continue
                found, distance = nearest_rows(x[rows], self.words[a:b])
                found = self.ids[a + found]
                better = (distance < low[rows]) | ((distance == low[rows]) & (found < best[rows]))
                best[rows[better]], low[rows[better]] = found[better], distance[better]
        return best, low


def nearest_k_rows(x: np.ndarray, c: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` nearest rows of ``c`` for each row of ``x``, nearest first.

    Used to route rows to space partitions, where rounding near a tie only moves
    a row to an equally near partition.
    """
    k = min(k, c.shape[0])
    if x.shape[0] == 0 or k == 0:
        return np.zeros((x.shape[0], k), dtype=np.int32)
    xn = np.einsum("ij,ij->i", x, x)
    cn = np.einsum("ij,ij->i", c, c)
    approx = xn[:, None] + cn[None, :] - 2.0 * (x @ c.T)
    return np.argsort(approx, axis=1, kind="stable")[:, :k].astype(np.int32)


def block_top_k(
    q: np.ndarray,
    q_ids: np.ndarray,
    c: np.ndarray,
    c_ids: np.ndarray,
    k,
    q_groups: np.ndarray | None = None,
    c_groups: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest corpus rows of every query row within one block pair.

    ``k`` is one number or one per query. When groups are given, a query never
    meets a corpus row of its own group (its own id, or its own fold).

    Returns parallel arrays (query index, corpus index, exact squared distance),
    ordered per query by distance and then by corpus id, so that merging the
    blocks of one query and keeping the first k again gives the exact answer.
    """
    nq, nc = q.shape[0], c.shape[0]
    empty = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float64))
    if nq == 0 or nc == 0:
        return empty
    ks = np.broadcast_to(np.asarray(k, dtype=np.int64), (nq,))
    id_rank = np.empty(nc, dtype=np.int64)
    id_rank[np.argsort(c_ids, kind="stable")] = np.arange(nc)
    members = None
    if q_groups is not None and c_groups is not None:
        members = {}
        for j, g in enumerate(c_groups):
            members.setdefault(g, []).append(j)
    qn = np.einsum("ij,ij->i", q, q)
    cn = np.einsum("ij,ij->i", c, c)
    cmax = cn.max()
    shortcut = (row for part in row_slices(nq, nc) for row in qn[part, None] + cn - 2.0 * (q[part] @ c.T))
    out_q, out_c, out_d = [], [], []
    for i, row in enumerate(shortcut):
        banned = members.get(q_groups[i], []) if members is not None else []
        if banned:
            row = row.copy()
            row[banned] = np.inf
        m = min(int(ks[i]), nc - len(banned))
        if m <= 0:
            continue
        kth = np.partition(row, m - 1)[m - 1]
        cand = np.flatnonzero(row <= kth + 2.0 * (_REL_SLACK * (qn[i] + cmax) + 1e-12))
        exact = ((c[cand] - q[i]) ** 2).sum(axis=1)
        order = np.lexsort((id_rank[cand], exact))[:m]
        out_q.append(np.full(len(order), i, dtype=np.int64))
        out_c.append(cand[order].astype(np.int64))
        out_d.append(exact[order])
    if not out_q:
        return empty
    return np.concatenate(out_q), np.concatenate(out_c), np.concatenate(out_d)


def pairs_within(
    q: np.ndarray, q_ids: np.ndarray, c: np.ndarray, c_ids: np.ndarray, radius2: float, forest: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query index, corpus index, squared distance) with distance at most ``sqrt(radius2)``.

    Only pairs with query id < corpus id are returned. With ``forest`` the
    pairs are thinned to a spanning forest of the block's links, which keeps
    every connection while emitting fewer than nq + nc pairs per block.
    """
    empty = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float64))
    if q.shape[0] == 0 or c.shape[0] == 0:
        return empty
    qn = np.einsum("ij,ij->i", q, q)
    cn = np.einsum("ij,ij->i", c, c)
    approx = qn[:, None] + cn[None, :] - 2.0 * (q @ c.T)
    slack = 2.0 * (_REL_SLACK * (qn[:, None] + cn[None, :]) + 1e-12)
    qi, ci = np.nonzero(approx <= radius2 + slack)
    keep = q_ids[qi] < c_ids[ci]
    qi, ci = qi[keep], ci[keep]
    diff = q[qi] - c[ci]
    d = np.einsum("ij,ij->i", diff, diff)
    ok = d <= radius2
    qi, ci, d = qi[ok], ci[ok], d[ok]
    if not forest or len(qi) == 0:
        return qi.astype(np.int64), ci.astype(np.int64), d
    parent: dict = {}

    def find(x):
        root = x
        while parent.get(root, root) != root:
            root = parent[root]
        while parent.get(x, x) != root:
            parent[x], x = root, parent[x]
        return root

    take = []
    for n, (a, b) in enumerate(zip(q_ids[qi], c_ids[ci])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            take.append(n)
    take = np.asarray(take, dtype=np.int64)
    return qi[take].astype(np.int64), ci[take].astype(np.int64), d[take]
