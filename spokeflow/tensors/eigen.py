"""Top eigenvectors of Gram matrices, using the same solver and convergence criterion at every scale."""

from collections.abc import Callable
from typing import NamedTuple, Protocol, Self, TypeVar

import numpy as np

TOLERANCE = 1e-4
MAX_PASSES = 300

# Eigenvalue gaps below this fraction of the largest eigenvalue are treated as rounding error.
_ROUNDOFF_TOLERANCE = 1e-12
# Directions with an eigenvalue below this fraction of the largest cannot be recovered from a Gram matrix.
_NEGLIGIBLE_THRESHOLD = 1e-10


class Block(Protocol):
    """A tall-and-skinny matrix that may be distributed; only its small products need to be collected."""

    def gram(self) -> np.ndarray:
        """Return the Gram matrix of the columns."""

    def times(self, matrix: np.ndarray) -> Self:
        """Right-multiply by a small local matrix."""

    def beside(self, other: Self) -> Self:
        """Concatenate horizontally, appending the columns of ``other``."""


class LocalBlock(NamedTuple):
    """An in-memory :class:`Block` that is small enough to broadcast."""

    matrix: np.ndarray

    def gram(self) -> np.ndarray:
        return self.matrix.T @ self.matrix

    def times(self, matrix: np.ndarray) -> "LocalBlock":
        return LocalBlock(self.matrix @ matrix)

    def beside(self, other: "LocalBlock") -> "LocalBlock":
        return LocalBlock(np.hstack([self.matrix, other.matrix]))


AnyBlock = TypeVar("AnyBlock", bound=Block)

# Maximum number of blocks of ``get_block_width`` columns that the solver holds at once, including copies.
MAX_BASIS_BLOCKS = 24


def get_block_width(rank: int, size: int) -> int:
    """Return the number of vectors per block, oversampling ``rank`` to speed up convergence."""
    return min(rank + max(10, rank // 2), size)


def initial_block_rows(codes: np.ndarray, width: int) -> np.ndarray:
    """Generate rows of the initial block by hashing each (code, column) to a deterministic value in [0, 1]."""
    hashes = (codes.astype(np.uint64)[:, None] << 20) + np.arange(
        1, width + 1, dtype=np.uint64
    )
    for _ in range(3):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 31
    return hashes / 2.0**64


def leading_eigenvectors(
    gram: np.ndarray, rank: int, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues of a small matrix in descending order, with their eigenvectors.

    Eigenvectors are only unique up to sign, or up to rotation for repeated eigenvalues. They are aligned with
    the columns of ``probes`` so that the result does not depend on Spark's nondeterministic summation order.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors[:, ::-1]
    has_gap = (
        -np.diff(eigenvalues)
        > 1e-9 * np.abs(eigenvalues[1:]) + _ROUNDOFF_TOLERANCE * eigenvalues[:1]
    )
    for cluster in np.split(np.arange(len(eigenvalues)), np.flatnonzero(has_gap) + 1):
        probe_indices = cluster[cluster < probes.shape[1]]
        eigenspace = eigenvectors[:, cluster]
        q, r = np.linalg.qr(eigenspace.T @ probes[:, probe_indices], mode="complete")
        q[:, : len(probe_indices)] *= np.where(np.diag(r) < 0, -1, 1)
        eigenvectors[:, cluster] = eigenspace @ q
    return eigenvalues[:rank], eigenvectors[:, :rank]


def _orthonormalize(
    block: AnyBlock, n_fixed: int, threshold: float
) -> tuple[AnyBlock, int]:
    """Extend the first ``n_fixed`` columns, which must be orthonormal, to an orthonormal basis of the block.

    Also returns the number of added basis vectors. A second pass reorthogonalizes to remove rounding error.
    """
    for _ in range(2):
        gram = block.gram()
        overlap = gram[:n_fixed, n_fixed:]
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram[n_fixed:, n_fixed:] - overlap.T @ overlap
        )
        is_significant = eigenvalues > max(
            threshold, _NEGLIGIBLE_THRESHOLD * eigenvalues.max(initial=0.0)
        )
        scaled = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        threshold = 0.0
        block = block.times(
            np.hstack(
                [np.eye(len(gram), n_fixed), np.vstack([-overlap @ scaled, scaled])]
            )
        )
    return block, int(is_significant.sum())


def lanczos_eigenvectors(
    multiply: Callable[[AnyBlock], AnyBlock],
    start: AnyBlock,
    rank: int,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, AnyBlock]:
    """Compute the top ``rank`` eigenvalues and eigenvectors of the linear operator ``multiply``.

    Uses restarted block Lanczos iteration. Each multiplication scans the data, so wide blocks are used to
    reduce the number of passes. Stops when no eigenvalue's relative change exceeds ``tolerance`` or the basis
    cannot be extended. Raises ``LinAlgError`` if neither happens within ``MAX_PASSES``.
    """
    initial_basis, width = _orthonormalize(start, 0, 0.0)
    if not width:
        return np.zeros(0), initial_basis
    # ``workspace`` holds the start block, then the basis and its image. Three coefficient matrices select them.
    workspace = start.beside(initial_basis).beside(multiply(initial_basis))
    prev_eigenvalues = 0.0
    gram = workspace.gram()
    initial, basis, image = np.hsplit(
        np.eye(len(gram)), [len(gram) - 2 * width, len(gram) - width]
    )
    for _ in range(MAX_PASSES):
        eigenvalues, rotation = leading_eigenvectors(
            basis.T @ gram @ image, 3 * width, basis.T @ gram @ initial
        )
        basis = basis @ rotation
        image = image @ rotation
        n_retained = len(eigenvalues)
        max_change = tolerance * np.abs(eigenvalues[:rank]) + 1e-9 * eigenvalues[0]
        if np.all(np.abs(eigenvalues[:rank] - prev_eigenvalues) <= max_change):
            return eigenvalues[:rank], workspace.times(basis[:, :rank])
        residuals = (image - basis * eigenvalues)[:, :width]
        extended_basis, n_added = _orthonormalize(
            workspace.times(np.hstack([basis, residuals])),
            n_retained,
            (_NEGLIGIBLE_THRESHOLD * eigenvalues[0]) ** 2,
        )
        if not n_added:
            return eigenvalues[:rank], workspace.times(basis[:, :rank])
        new_vectors = extended_basis.times(np.eye(n_retained + n_added)[:, n_retained:])
        workspace = (
            workspace.times(np.hstack([initial, image]))
            .beside(multiply(new_vectors))
            .beside(extended_basis)
        )
        prev_eigenvalues = eigenvalues[:rank]
        gram = workspace.gram()
        initial, image, basis = np.hsplit(
            np.eye(len(gram)), [initial.shape[1], len(gram) - n_retained - n_added]
        )
    raise np.linalg.LinAlgError(
        f"the eigenvalues have not settled in {MAX_PASSES} passes"
    )


def local_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray],
    size: int,
    rank: int,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`lanczos_eigenvectors` on NumPy arrays, for blocks whose ``size`` rows fit in memory."""
    start = LocalBlock(initial_block_rows(np.arange(size), get_block_width(rank, size)))
    eigenvalues, eigenvectors = lanczos_eigenvectors(
        lambda block: LocalBlock(multiply(block.matrix)), start, rank, tolerance
    )
    return eigenvalues, eigenvectors.matrix
