"""Per-partition Gram matrix products for the sparse tile-by-sample matrix, and a matrix-free eigensolver."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRODUCT_FIELDS = "sample_no_a int, sample_no_b int, product double"
GRAM_PRODUCT_FIELDS = "cell long, value double"

_DENSE_CELLS = 2**22
_TRIAL_VECTORS = 48
_MAX_BASIS = 8 * _TRIAL_VECTORS
_TOLERANCE = 1e-10


def _iter_dense_matrices(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Convert sparse rows, given as lists of `indices` and `entries`, to dense matrices of bounded size."""
    for start in range(0, len(batch), step := max(_DENSE_CELLS // width, 1)):
        rows = batch[start : start + step]
        matrix = np.zeros((len(rows), width))
        matrix[rows["indices"].value_parent_indices(), rows["indices"].flatten()] = (
            rows["entries"].flatten()
        )
        yield matrix


def make_block_products_fn(block_size: int, n_samples: int):
    """Return a `mapInArrow` function that computes the dot products between two blocks of samples.

    Rows must be sorted by `blocks`, which encodes the block pair as `first_block * 2**32 + second_block`.
    Indices below `block_size` belong to the first block, and the rest to the second if it is a different block.
    """

    def iter_keyed_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["blocks"]).run_ends.to_pylist()
            for begin, end in zip([0, *run_ends], run_ends):
                key, width = batch["blocks"][begin].as_py(), min(
                    2 * block_size, n_samples
                )
                yield from (
                    (key, matrix)
                    for matrix in _iter_dense_matrices(batch[begin:end], width)
                )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, matrices in groupby(iter_keyed_matrices(batches), itemgetter(0)):
            first_block, second_block = divmod(key, 2**32)
            second_columns = (
                slice(block_size)
                if first_block == second_block
                else slice(block_size, None)
            )
            products = sum(
                matrix[:, :block_size].T @ matrix[:, second_columns]
                for _, matrix in matrices
            )
            a, b = np.indices(products.shape, np.int32)
            a = a + first_block * block_size
            b = b + second_block * block_size
            mask = (a < b) & (b < n_samples)
            yield pa.record_batch(
                {
                    "sample_no_a": a[mask],
                    "sample_no_b": b[mask],
                    "product": products[mask],
                }
            )

    return multiply


def make_gram_multiply_fn(vectors: np.ndarray):
    """Return a `mapInArrow` function that multiplies the sample Gram matrix by `vectors` without materialising it."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros(vectors.shape)
        for batch in batches:
            for matrix in _iter_dense_matrices(batch, len(vectors)):
                product += matrix.T @ (matrix @ vectors)
        nonzero_indices = np.flatnonzero(product)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": product.ravel()[nonzero_indices]}
        )

    return multiply


def compute_top_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray],
    dimension: int,
    count: int,
    abs_tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues and their eigenvectors for the symmetric matrix applied by `multiply`.

    Uses block Lanczos with restarts: the basis is extended with the residuals of the leading estimates
    until they converge. A matrix no larger than the initial block needs only one multiplication.
    """
    block_size = min(dimension, max(_TRIAL_VECTORS, count))
    new_vectors = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimension, block_size))
    ).Q
    basis = products = np.empty((dimension, 0))
    while True:
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, multiply(new_vectors)])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1]
        coefficients = coefficients[:, ::-1][:, :_MAX_BASIS]
        basis = basis @ coefficients
        products = products @ coefficients
        residuals = (
            products[:, :block_size] - basis[:, :block_size] * eigenvalues[:block_size]
        )
        if len(eigenvalues) >= dimension or np.linalg.norm(residuals[:, :count]) <= max(
            _TOLERANCE * eigenvalues[0], abs_tolerance
        ):
            return eigenvalues[:count], basis[:, :count]
        new_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
