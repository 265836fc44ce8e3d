"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

Householder reflections turn the matrix into an upper bidiagonal one, ``B``.
The differential qd algorithm with shifts (dqds) finds the squares of its
singular values without subtracting, so small ones are as accurate as large
ones. The vectors are those of the tridiagonal ``B'B``: for each value, two
factorisations of ``B'B`` minus the value, one from the top and one from the
bottom, meet in the row where the residual is smallest, and the vector follows
from there by multiplications alone.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``B``, and the orthogonal ``v`` with ``r'r = v B'B v'``."""
    n = r.shape[1]
    a = np.concatenate([r, np.zeros((max(0, n - len(r)), n))])
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        """A unit vector whose reflection leaves only the first entry of ``x``."""
        if not x[1:].any():
            return None
        u = x / np.abs(x).max()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        return u / np.linalg.norm(u)

    for k in range(n):
        if (u := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2 and (u := reflector(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The eigenvalues of ``B'B`` from largest to smallest, by dqds."""
    found: list[float] = []
    blocks = [(diagonal**2, above**2, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        # The smallest value is found at the end, so the smaller rows go there.
        if q[0] < q[-1]:
            q, e = q[::-1].copy(), e[::-1].copy()
        while len(q) > 1:
            # A negligible coupling parts the matrix; the tail is settled first.
            small = np.flatnonzero(e <= (32 * EPS) ** 2 * (np.minimum(q[:-1], q[1:]) + moved))
            if len(small):
                cut = small[-1] + 1
                blocks.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            shift = _bold_shift(q, e)
            if isinstance(step := _qd_step(q, e, shift), float):
                # What was missing says how far the shift was off.
                shift = max(0.0, (shift + step) * (1 - 4 * EPS))
                if isinstance(step := _qd_step(q, e, shift), float):
                    shift = _safe_shift(q, e)
                    step = _qd_step(q, e, shift)
                    if isinstance(step, float):
                        shift, step = 0.0, _qd_step(q, e, 0.0)
            q, e = step
            moved += shift
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1]


def _safe_shift(q: np.ndarray, e: np.ndarray) -> float:
    """A value never above the smallest eigenvalue: one over the trace of the inverse."""
    d, total = q[0], 0.0
    for i in range(len(q)):
        if d <= 0:
            return 0.0
        total += 1 / d
        if i < len(e):
            d *= q[i + 1] / (d + e[i])
    return (1 - 16 * len(q) * EPS) / total


def _bold_shift(q: np.ndarray, e: np.ndarray) -> float:
    """About the smallest eigenvalue, from the last two rows; it may be above."""
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    low = (a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(c))
    return max(0.0, low * (1 - 4 * EPS))


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | float:
    """One differential qd step; if the shift is above the smallest eigenvalue, the negative value met."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return float(d)
        new_q[i] = d + e[i]
        if new_q[i] == 0:
            new_e[i], d = 0.0, q[i + 1] - shift
            continue
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    if d < 0:
        return float(d)
    new_q[-1] = d
    return new_q, new_e


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of ``B'B``, one column for each of ``values``, which fall.

    Values closer together than a thousandth get vectors that are made
    orthogonal to each other, so repeated values have a basis of their space.
    """
    n = len(diagonal)
    squares, couplings, products = diagonal**2, above**2, diagonal[:-1] * above
    floor = EPS * EPS * max(squares.max(), couplings.max(initial=0), np.finfo(float).tiny / EPS**3)
    sure = lambda x: x if abs(x) > floor else floor
    found = np.zeros((n, len(values)))
    for j, value in enumerate(values):
        down, up = np.zeros(n - 1), np.zeros(n - 1)
        top, bottom = np.empty(n), np.empty(n)
        top[0], bottom[-1] = -value, squares[-1] - value
        for i in range(n - 1):
            pivot = sure(top[i] + squares[i])
            down[i] = products[i] / pivot
            top[i + 1] = couplings[i] * (top[i] / pivot) - value
        for i in range(n - 2, -1, -1):
            pivot = sure(couplings[i] + bottom[i + 1])
            up[i] = products[i] / pivot
            bottom[i] = squares[i] * (bottom[i + 1] / pivot) - value
        near = found[:, :j][:, np.abs(values[:j] - value) <= 1e-3 * value]
        residual = np.maximum(np.abs(top + bottom + value), floor)
        # Where earlier vectors of the same value are large, theirs would be found again.
        meet = int(np.argmax(np.maximum(1 - (near**2).sum(1), 0) / residual))
        above_pivots, below_pivots = top[:meet] + squares[:meet], couplings[meet:] + bottom[meet + 1 :]

        def solve(y: np.ndarray, down=down, up=up, meet=meet, pivots=(above_pivots, below_pivots), twist=top[meet] + bottom[meet] + value) -> np.ndarray:
            """What ``B'B`` minus the value turns into ``y``, up to a factor."""
            z = y.copy()
            for i in range(meet):
                z[i + 1] -= down[i] * z[i]
            for i in range(n - 2, meet - 1, -1):
                z[i] -= up[i] * z[i + 1]
            z[:meet] /= [sure(x) for x in pivots[0]]
            z[meet + 1 :] /= [sure(x) for x in pivots[1]]
            z[meet] /= sure(twist)
            for i in range(meet - 1, -1, -1):
                z[i] -= down[i] * z[i + 1]
            for i in range(meet, n - 1):
                z[i + 1] -= up[i] * z[i]
            return z / np.abs(z).max()

        z = solve(np.eye(n)[meet])
        for step in range(4):
            if step and near.size:
                z = solve(z)
            for _ in range(2):
                z -= near @ (near.T @ z)
                z /= np.linalg.norm(z)
        found[:, j] = z
    return found


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of ``r'r``, falling, and their unit eigenvectors as columns.

    Directions without any spread are left out.
    """
    scale = np.abs(r).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((r.shape[1], 0))
    diagonal, above, v = bidiagonalise(r / scale)
    values = squared_singular_values(diagonal, above)
    values = values[values > (8 * len(values) * EPS) ** 2 * values[0]][:most]
    return values * scale**2, v @ right_vectors(diagonal, above, values)
