"""Eigenvectors of a symmetric matrix by spectral divide and conquer over polar decompositions.

The orthogonal polar factor of ``A - s I`` has the eigenvectors of ``A``, with
eigenvalue 1 above the shift ``s`` and -1 below it. So it gives the projector
onto the subspace above the shift; the matrix splits into two smaller ones,
and these are split in turn until single components remain.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by QR-based, dynamically weighted Halley steps."""
    n = len(a)
    x = a / np.linalg.norm(a)
    lower = EPS  # No singular value that matters lies below it; weights follow from this bound.
    for _ in range(60):
        square = lower * lower
        d = (4 * (1 - square) / square**2) ** (1 / 3) if lower < 1 else 0.0
        root = math.sqrt(1 + d)
        p = root + math.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([math.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / math.sqrt(r) * basis[:n] @ basis[n:].T
        new = (new + new.T) / 2
        lower = min(1.0, lower * (p + q * square) / (1 + r * square))
        moved = np.linalg.norm(new - x)
        x = new
        if moved <= 10 * EPS * math.sqrt(n) or (lower == 1.0 and moved <= 1e-5):
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first ``k`` columns span the larger eigenvalues' subspace, and ``k``; None if all are equal."""
    n = len(a)
    centre = np.trace(a) / n
    spread = np.linalg.norm(a - centre * np.eye(n)) / math.sqrt(n)
    # The mean lies between the eigenvalues. A shift that meets one of them projects badly, so others follow.
    for step in (0.0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        factor = polar_factor(a - (centre + step * spread) * np.eye(n))
        above = (factor + np.eye(n)) / 2
        k = round(float(np.trace(above)))
        if 0 < k < n and np.linalg.norm(above @ above - above) <= 1e-10 * n:
            start = np.random.default_rng(n).standard_normal((n, k))
            basis, _ = np.linalg.qr(above @ start)
            basis, _ = np.linalg.qr(above @ basis, mode="complete")
            return basis, k
    return None


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(a)

    def components(block: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(block)
        if n > 1 and np.linalg.norm(block - np.diag(np.diag(block))) > 4 * EPS * scale and (parts := split(block)):
            basis, k = parts
            inner = basis.T @ block @ basis
            values, vectors = components((inner[:k, :k] + inner[:k, :k].T) / 2, wanted)
            vectors = basis[:, :k] @ vectors
            if k < wanted:
                more, others = components((inner[k:, k:] + inner[k:, k:].T) / 2, wanted - k)
                values, vectors = np.r_[values, more], np.hstack([vectors, basis[:, k:] @ others])
            return values, vectors
        order = np.argsort(-np.diag(block), kind="stable")[:wanted]
        return np.diag(block)[order], np.eye(n)[:, order]

    values, vectors = components((a + a.T) / 2, min(count, len(a)))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
