"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, the factors LDLᵀ of ``matrix - shift * I`` tell how many eigenvalues lie above
a shift. Such counts isolate each eigenvalue in an interval of its own; Rayleigh quotient iteration then
converges to it cubically, and the interval certifies that it is the one with that number.
"""

from __future__ import annotations

import numpy as np

_PIVOT = (1 + 17**0.5) / 8  # the ratio that keeps elements smallest with pivots of one and two rows


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` are greater than ``shift``.

    Pivots are chosen from the whole remaining matrix, one row or a pair of rows at a time, so the
    count is as stable as an eigenvalue solver: exact but for eigenvalues within rounding of the shift.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        i = int(diagonal.argmax())
        r, s = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        largest = abs(rest[r, s])
        if largest == 0:
            break
        if diagonal[i] >= _PIVOT * largest:
            chosen = [i]
            above += rest[i, i] > 0
        else:  # a pair whose block has one positive and one negative eigenvalue
            chosen = [int(r), int(s)]
            above += 1
        others = np.delete(np.arange(len(rest)), chosen)
        sides = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - sides @ np.linalg.solve(rest[np.ix_(chosen, chosen)], sides.T)
    return int(above)


def _refined(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray], number: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, at right angles to the vectors ``found``."""
    size, norm = len(matrix), np.abs(matrix).sum(axis=1).max()
    vector = np.random.default_rng(number).standard_normal(size)
    shift = (low + high) / 2
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + norm * 1e-15) * np.eye(size), vector)
        for _ in range(2):
            for other in found:
                vector -= (other @ vector) * other
            vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - value * vector) <= 4 * size * np.finfo(float).eps * norm:
            break
        if step >= 2:  # the first steps keep to the interval, so that the right vector grows
            shift = value
    return float(value), vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` positive eigenvalues in falling order, and their unit eigenvectors as columns.

    Eigenvalues that are zero to rounding are left out. Of equal eigenvalues, each gets a vector of its own,
    at right angles to the others.
    """
    size = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    least = norm * size * np.finfo(float).eps
    counts = {least: count_above(matrix, least), norm * 1.001: 0} if norm else {}
    values: list[float] = []
    vectors: list[np.ndarray] = []
    while len(values) < min(count, counts.get(least, 0)):
        number = len(values) + 1
        low = max(s for s, above in counts.items() if above >= number)
        high = min(s for s, above in counts.items() if above < number)
        alone = counts[low] == number and counts[high] == number - 1
        if alone or high - low <= 4 * least:
            value, vector = _refined(matrix, low, high, vectors, number)
            if low - least <= value <= high + least:
                values.append(value)
                vectors.append(vector)
                continue
            if high - low <= 4 * least:
                raise ArithmeticError(f"eigenvalue {number} was not found in its interval")
        middle = (low + high) / 2
        counts[middle] = count_above(matrix, middle)
    return np.array(values), np.array(vectors).reshape(len(values), size).T
