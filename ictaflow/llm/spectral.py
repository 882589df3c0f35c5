"""Eigenvectors of small symmetric matrices by spectral divide and conquer.

The polar factor of a shifted matrix has eigenvalue 1 where the matrix lies
above the shift and -1 where it lies below, so it gives the projector on the
upper invariant subspace. Each half is then divided in the same way.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a square matrix by the dynamically weighted
    Halley iteration, each step by a QR decomposition."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # a lower bound of the smallest singular value; singular matrices count as nearly singular
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))
    except np.linalg.LinAlgError:
        low = 0.0
    low = min(max(low, EPS), 1.0)
    for _ in range(60):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        wa = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        after = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        low = min(low * (wa + wb * square) / (1 + wc * square), 1.0)
        change, x = np.linalg.norm(after - x), after
        if 1 - low < 10 * EPS and change < np.cbrt(EPS):  # the iteration is cubic
            break
    return x


def split(a: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns, as many as the second result
    says, span the eigenvectors of ``a`` above some shift inside its spectrum.

    The first shift is the mean eigenvalue. Where an eigenvalue lies on the
    shift the halves stay coupled, and another shift is drawn nearby.
    """
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    best = None
    for attempt in range(20):
        shift = mean + (attempt > 0) * spread * draw.uniform(-0.5, 0.5)
        upper = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(upper))
        if not 0 < rank < n:
            continue
        basis = np.linalg.qr(upper @ draw.standard_normal((n, rank)))[0]
        basis = np.linalg.qr(np.linalg.qr(upper @ basis)[0], mode="complete")[0]
        coupling = np.linalg.norm(basis[:, :rank].T @ a @ basis[:, rank:])
        if best is None or coupling < best[0]:
            best = coupling, basis, rank
        if coupling <= 4 * n * EPS * np.linalg.norm(a):
            break
    return best[1:]


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their
    unit eigenvectors as columns. Equal eigenvalues give any basis of their space."""
    a, draw = (a + a.T) / 2, np.random.default_rng(0)
    values, vectors = [], []
    blocks, scale = [np.eye(len(a))], np.linalg.norm(a)
    while blocks and len(values) < count:
        basis = blocks.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        mean = np.trace(part) / len(part)
        if len(part) == 1 or np.linalg.norm(part - mean * np.eye(len(part))) <= 4 * len(a) * EPS * scale:
            values += [mean] * len(part)
            vectors += list(basis.T)
            continue
        turn, rank = split(part, draw)
        blocks += [basis @ turn[:, rank:], basis @ turn[:, :rank]]
    order = np.argsort(-np.array(values), kind="stable")[:count]
    return np.array(values)[order], np.array(vectors).reshape(-1, len(a))[order].T
