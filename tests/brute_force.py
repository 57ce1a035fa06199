"""A plain-Python decision tree learner written directly from the rules.

It enumerates every candidate split of every node in the simplest way, so it
serves as an independent check of the Spark learner on small inputs.
"""

from __future__ import annotations

import math


def plogp(p: float) -> float:
    return p * math.log2(p) if p > 0 else 0.0


def entropy2(zeros: float, ones: float) -> float:
    total = zeros + ones
    if total <= 0:
        return 0.0
    return -(plogp(zeros / total) + plogp(ones / total)) + 0.0


def side_entropy(rows) -> tuple[float, float]:
    z = sum(w for _, t, w in rows if t == 0)
    o = sum(w for _, t, w in rows if t == 1)
    return z + o, entropy2(z, o)


def best_split(rows, used: set, width: int):
    """rows: list of (features, target, weight).  Returns (gain, feature, threshold) or None."""
    w_all, h_all = side_entropy(rows)
    best = None
    for f in range(width):
        if f in used:
            continue
        values = sorted({r[0][f] + 0.0 for r in rows})
        for v in values:
            left = [r for r in rows if r[0][f] <= v]
            right = [r for r in rows if r[0][f] > v]
            if not right:
                continue
            wl, hl = side_entropy(left)
            wr, hr = side_entropy(right)
            gain = h_all - (wl * hl + wr * hr) / (wl + wr)
            key = (-round(gain, 12), f, v)
            if best is None or key < best[0]:
                best = (key, gain, f, v)
    return None if best is None else best[1:]


def fit(rows, max_depth: int = 4, excluded=(), width: int | None = None):
    """Return {node_id: (depth, feature, threshold, value, n_rows, n_positive, gain)}."""
    width = len(rows[0][0]) if width is None else width
    out = {}

    def grow(node_id, depth, part, used):
        n = len(part)
        pos = sum(1 for _, t, _ in part if t == 1)
        weight = sum(w for _, _, w in part)
        value = 1 if 2 * pos > n else 0
        if pos in (0, n) or depth >= max_depth or len(used) >= width or not weight > 0:
            out[node_id] = (depth, None, None, value, n, pos, None)
            return
        found = best_split(part, used, width)
        if found is None:
            out[node_id] = (depth, None, None, value, n, pos, None)
            return
        gain, f, v = found
        out[node_id] = (depth, f, v, None, n, pos, gain)
        grow(2 * node_id, depth + 1, [r for r in part if r[0][f] <= v], used | {f})
        grow(2 * node_id + 1, depth + 1, [r for r in part if r[0][f] > v], used | {f})

    grow(1, 0, rows, set(excluded))
    return out
