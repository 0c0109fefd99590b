"""Cell-level design of a single fit, and the normal equations assembled from its cells."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlens.operators.gee.model import Model

# Eigenvalues of a cross-product matrix (scaled to a unit diagonal) below this threshold are treated as 0.
RANK_TOLERANCE = 1e-11


class BlockMatrix(NamedTuple):
    """A symmetric matrix ``[[core, border], [border', diag(diagonal)]]`` over all terms."""

    core: np.ndarray
    border: np.ndarray
    diagonal: np.ndarray


class CellDesign:
    """Model terms derived from the factor levels in a table of cells.

    Within a cell, every term is either 0 or an element of the basis ``(1, variables...)``. Each cell thus
    has a small vector or matrix over that basis, which ``vector`` and ``blocks`` sum into the full system.

    The indicators of the highest-cardinality factor are ordered last. They are mutually exclusive, so
    their block is diagonal, and fit time and memory scale linearly with the number of levels.
    """

    def __init__(self, model: Model, cells: pa.Table):
        self._values = {factor: cells[factor].to_pylist() for factor in model.factors}
        levels = {
            factor: sorted(set(values)) for factor, values in self._values.items()
        }
        indicators = [
            effect for effect in model.effects if effect.factor and not effect.variable
        ]
        largest_effect = max(
            indicators, key=lambda effect: len(levels[effect.factor]), default=None
        )
        effects = sorted(model.effects, key=lambda effect: effect == largest_effect)

        # 1-based term index for each cell and effect. Reference levels get index 0, which is dropped.
        self.terms: list[str] = []
        self._places = np.zeros((cells.num_rows, len(effects)), dtype=int)
        for column, effect in enumerate(effects):
            names = levels[effect.factor][1:] if effect.factor else [""]
            term_index = {
                name: index for index, name in enumerate(names, len(self.terms) + 1)
            }
            self._places[:, column] = [
                term_index.get(value, 0)
                for value in self._values.get(effect.factor, names)
            ]
            self.terms += [effect.prefix + name + effect.suffix for name in names]
        self._basis = [
            [None, *model.variables].index(effect.variable) for effect in effects
        ]
        self._core_effects = len(effects) - bool(largest_effect)
        self._core_terms = len(self.terms) - (
            len(levels[largest_effect.factor]) - 1 if largest_effect else 0
        )

    def vector(self, cell_vectors: np.ndarray) -> np.ndarray:
        """Sum per-cell vectors into a single vector over all terms. Entries beyond the basis are ignored."""
        return np.bincount(
            self._places.ravel(),
            cell_vectors[:, self._basis].ravel(),
            len(self.terms) + 1,
        )[1:]

    def blocks(self, cell_matrices: np.ndarray) -> BlockMatrix:
        """Sum per-cell symmetric matrices into a block matrix over all terms. Entries beyond the basis are ignored."""
        height = self._core_terms + 1
        width = len(self.terms) + 1
        flat_indices = (
            self._places[:, : self._core_effects, None] * width
            + self._places[:, None, :]
        )
        entries = cell_matrices[:, self._basis[: self._core_effects]][:, :, self._basis]
        core_rows = np.bincount(
            flat_indices.ravel(), entries.ravel(), height * width
        ).reshape(height, width)
        diagonal = self.vector(np.diagonal(cell_matrices, axis1=1, axis2=2))
        return BlockMatrix(
            core_rows[1:, 1:height],
            core_rows[1:, height:],
            diagonal[self._core_terms :],
        )

    def lines(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the intercept and slopes of each cell's linear predictor."""
        return (
            np.append(0.0, coefficients)[self._places]
            @ np.eye(max(self._basis) + 1)[self._basis]
        )

    def line_rows(self, coefficients: np.ndarray) -> list[dict]:
        """Return the ``lines`` result as records, deduplicated by combination of factor levels."""
        by_levels = {
            tuple(levels): line
            for line, *levels in zip(self.lines(coefficients), *self._values.values())
        }
        return [{"levels": levels, "line": line} for levels, line in by_levels.items()]


class NormalEquations:
    """Solver for ``A x = b`` that eliminates the diagonal block first, using a Schur complement.

    ``A^-1 = U S^-1 U' + E``, where ``S`` is the Schur complement and ``E`` inverts the diagonal block.
    The ``nullity`` eigenvectors of ``S`` with the smallest eigenvalues are dropped; by default, those with
    eigenvalues below ``RANK_TOLERANCE``. ``aliased`` flags the terms that load on a dropped eigenvector
    and therefore cannot be estimated.
    """

    def __init__(self, matrix: BlockMatrix, nullity: int | None = None):
        core, border, diagonal = matrix
        self._size = len(core)
        back_substitution = np.vstack([np.eye(self._size), -(border / diagonal).T])
        self._reciprocals = np.append(np.zeros(self._size), 1 / diagonal)

        norms = np.sqrt(
            np.append(np.where(np.diag(core) > 0, np.diag(core), 1.0), diagonal)
        )
        scales = norms[: self._size]
        eigenvalues, eigenvectors = np.linalg.eigh(
            (core - (border / diagonal) @ border.T) / np.outer(scales, scales)
        )
        self.nullity = (
            int((eigenvalues < RANK_TOLERANCE).sum()) if nullity is None else nullity
        )
        directions = back_substitution @ (eigenvectors / scales[:, None])
        null_space, self._directions = np.hsplit(directions, [self.nullity])
        self._values = eigenvalues[self.nullity :]
        self.aliased = ((null_space * norms[:, None]) ** 2).sum(axis=1) > RANK_TOLERANCE

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Return ``A^-1 rhs``."""
        return (
            self._directions @ (rhs @ self._directions / self._values)
            + self._reciprocals * rhs
        )

    def inverse_diagonal(self) -> np.ndarray:
        """Return the diagonal of ``A^-1``."""
        return (self._directions**2 / self._values).sum(axis=1) + self._reciprocals

    def sandwich_diagonal(self, meat: BlockMatrix) -> np.ndarray:
        """Return the diagonal of the sandwich estimator ``A^-1 meat A^-1``."""
        top, bottom = np.vsplit(self._directions, [self._size])
        meat_u = np.vstack(
            [
                meat.core @ top + meat.border @ bottom,
                meat.border.T @ top + meat.diagonal[:, None] * bottom,
            ]
        )
        bread = self._directions / self._values
        schur_part = (
            (
                bread @ (self._directions.T @ meat_u)
                + 2 * self._reciprocals[:, None] * meat_u
            )
            * bread
        ).sum(axis=1)
        return schur_part + self._reciprocals**2 * np.append(
            np.zeros(self._size), meat.diagonal
        )
