"""Singular values and right singular vectors of a small square matrix by way of a bidiagonal one.

Householder reflections make the matrix upper bidiagonal. Its squared singular values come from dqds, a
qd iteration with shifts that keeps small values accurate. Each vector comes from a twisted
factorisation: one from the top and one from the bottom, joined where they fit best.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def leading_directions(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest squared singular values, falling, and their unit right vectors as columns.

    Values that are zero but for rounding are left out, so fewer may come back.
    """
    diagonal, above, right = bidiagonal(matrix)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if scale == 0:
        return np.zeros(0), np.zeros((len(diagonal), 0))
    diagonal, above = diagonal / scale, above / scale
    diagonal = np.where(np.abs(diagonal) < EPS**2, EPS**2, diagonal)
    values = squared_values(diagonal**2, above**2)[:wanted]
    values = values[values > (len(diagonal) * EPS) ** 2 * values[0]]
    above = np.where(np.abs(above) < len(diagonal) * EPS, 0, above)  # so that equal values have vectors in separate blocks
    return values * scale**2, right @ twisted_vectors(diagonal, above, values)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of U'AV for a square A, and V."""
    a, n = np.array(matrix, dtype=np.float64), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """v such that x - v(v'x) is zero but for its first entry."""
    size = np.abs(x).max(initial=0)
    if size == 0:
        return np.zeros_like(x)
    v = x / size
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v * (np.sqrt(2) / np.linalg.norm(v))


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, falling, of a bidiagonal matrix with squared entries `q` (diagonal) and `e`."""
    found, blocks = [], [(q.tolist(), e.tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        lowest = 0.0
        while len(q) > 1:
            small = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (moved + min(q[i], q[i + 1]))), None)
            if small is not None:
                blocks.append((q[: small + 1], e[:small], moved))
                q, e, lowest = q[small + 1 :], e[small + 1 :], 0.0
                continue
            if 1.5 * q[0] < q[-1]:  # small values are found at the end
                q, e = q[::-1], e[::-1]
            shift = lowest * (1 - min(0.5, e[-1] / max(q[-2], e[-1]))) * (1 - 4 * EPS)
            for attempt in range(4):
                step = _qd_step(q, e, shift if attempt < 3 else 0.0)
                if step:
                    break
                shift /= 4
            q, e, lowest, shift = *step, shift if attempt < 3 else 0.0
            moved += shift
        found += [x + moved for x in q]
    return np.sort(found)[::-1]


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One step of dqds and its smallest pivot; nothing if the shift exceeds the smallest value."""
    d = lowest = q[0] - shift
    new_q, new_e = [], []
    for after, beside in zip(q[1:], e):
        if shift and d <= 0:
            return None
        new_q.append(d + beside)
        ratio = after / new_q[-1]
        new_e.append(beside * ratio)
        d = d * ratio - shift
        lowest = min(lowest, d)
    return None if shift and d < 0 else ([*new_q, d], new_e, lowest)


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B for the eigenvalues `values`, as columns at right angles to each other."""
    n = len(diagonal)
    d, low = diagonal**2, above / diagonal[: n - 1]
    vectors = np.zeros((n, len(values)))
    tiny = EPS**2 * values[0]
    for column, value in enumerate(values):
        down, up = np.zeros(n), np.zeros(n)  # multipliers from the top and from the bottom
        from_top, from_bottom = np.full(n, -value), np.full(n, d[-1] - value)
        for i in range(n - 1):
            down[i] = d[i] * low[i] / (from_top[i] + d[i] or tiny)
            from_top[i + 1] = down[i] * low[i] * from_top[i] - value
        for i in range(n - 2, -1, -1):
            ratio = d[i] / (d[i] * low[i] ** 2 + from_bottom[i + 1] or tiny)
            up[i] = low[i] * ratio
            from_bottom[i] = from_bottom[i + 1] * ratio - value
        near = vectors[:, :column][:, values[:column] - value < 1e-3 * value]
        best, most = None, -1.0
        for twist in np.argsort(np.abs(from_top + from_bottom + value)):
            z = np.zeros(n)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            z -= near @ (near.T @ z)  # equal values leave the direction open: take one not used yet
            if (left := np.linalg.norm(z)) > most:
                best, most = z / left if left else z, left
            if most > 0.5:
                break
        best -= near @ (near.T @ best)
        vectors[:, column] = best / np.linalg.norm(best)
    return vectors
