"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, differential quotient-
difference steps (dqds) find the squared singular values to high relative
accuracy, and a twisted factorisation gives each one's vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny


def _reflection(column: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection leaves only the first entry of ``column``; zeros if none is needed."""
    normal = column.copy()
    length = np.linalg.norm(column)
    normal[0] += np.copysign(length, column[0])
    size = np.linalg.norm(normal)
    return normal / size if size > 0 else np.zeros_like(normal)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and superdiagonal of B, and W, with ``matrix = U B W.T`` for some orthogonal U."""
    b, size = matrix.astype(float).copy(), len(matrix)
    right = np.eye(size)
    for at in range(size):
        normal = _reflection(b[at:, at])
        b[at:, at:] -= 2 * np.outer(normal, normal @ b[at:, at:])
        if at < size - 2:
            normal = _reflection(b[at, at + 1 :])
            b[at:, at + 1 :] -= 2 * np.outer(b[at:, at + 1 :] @ normal, normal)
            right[:, at + 1 :] -= 2 * np.outer(right[:, at + 1 :] @ normal, normal)
    return np.diagonal(b).copy(), np.diagonal(b, 1).copy(), right


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds step, or None where the shift was above the smallest value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for at in range(len(e)):
        if d < 0:
            return None
        new_q[at] = max(d + e[at], _TINY)
        ratio = q[at + 1] / new_q[at]
        new_e[at] = e[at] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    blocks = [(diagonal**2, above**2, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= _EPS**2 * (q[1:] + moved))
            if len(small):  # the values on either side no longer depend on each other
                cut = small[-1] + 1
                blocks.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            if q[0] < q[-1]:
                # Reversed, the same values are found with the smallest last, where it converges.
                q, e = _reversed(q, e)
            middle, product = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
            low = product / (middle + np.sqrt(max(middle * middle - product, 0.0))) if middle > 0 else 0.0
            shift = low * (1 - 2 * _EPS)
            while (after := _step(q, e, shift)) is None:
                shift = shift / 4 if shift > _EPS * low else 0.0
            q, e = after
            moved += shift
        found.extend(q + moved)
    return np.sort(np.array(found))[::-1]


def _reversed(q: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The squares of the same matrix read from its end; its singular values are the same."""
    return q[::-1].copy(), e[::-1].copy()


def _twists(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B.T B - value`` from its top and its end, and the size of what is left at each place."""
    size, d, ratio = len(diagonal), diagonal**2, above / np.where(diagonal[:-1] == 0, _TINY, diagonal[:-1])
    down, up = np.empty(size - 1), np.empty(size - 1)
    top, end = np.empty(size), np.empty(size)
    top[0] = -value
    for at in range(size - 1):
        pivot = top[at] + d[at] or _TINY
        down[at] = d[at] * ratio[at] / pivot
        top[at + 1] = down[at] * ratio[at] * top[at] - value
    end[-1] = d[-1] - value
    for at in range(size - 2, -1, -1):
        if above[at] == 0:  # the matrix falls apart here
            up[at], end[at] = 0.0, d[at] - value
            continue
        pivot = d[at] * ratio[at] ** 2 + end[at + 1] or _TINY
        up[at] = ratio[at] * d[at] / pivot
        end[at] = end[at + 1] * d[at] / pivot - value
    return down, up, top + end + value


def right_singular_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit vector for each squared singular value, as columns; vectors of equal values are orthogonal."""
    size = len(diagonal)
    vectors = np.zeros((size, len(values)))
    for number, value in enumerate(values):
        down, up, left = _twists(diagonal, above, value) if size > 1 else (above, above, np.zeros(1))
        best, longest = None, -1.0
        for twist in np.argsort(np.abs(left), kind="stable"):
            vector = np.zeros(size)
            vector[twist] = 1.0
            for at in range(twist - 1, -1, -1):
                vector[at] = -down[at] * vector[at + 1]
            for at in range(twist, size - 1):
                vector[at + 1] = -up[at] * vector[at]
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= vectors[:, :number] @ (vectors[:, :number].T @ vector)
            length = np.linalg.norm(vector)
            if length > longest:
                best, longest = vector / max(length, _TINY), length
            if length > 0.5:
                break  # else it repeats an earlier vector of an equal value; another place gives another
        vectors[:, number] = best
    return vectors


def principal_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix, and their right singular vectors as columns."""
    largest = np.abs(matrix).max(initial=0.0)
    if largest == 0:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, above, right = bidiagonalise(matrix / largest)
    values = squared_singular_values(diagonal, above)[:count]
    return values * largest**2, right @ right_singular_vectors(diagonal, above, values)
