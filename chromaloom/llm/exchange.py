"""Word classes by exchange clustering (Kneser and Ney 1993), distributed as in Uszkoreit and Brants 2008.

The objective is the likelihood of the class bigram model. Each task iterates over the symbols of a
block, moves each to the class with the largest likelihood gain, and keeps its local counts exact.
Blocks do not see each other's updates within a round, so a round that lowers the likelihood is rolled
back, and later rounds update fewer blocks at once.

A round reads the materialized bigram tiles, shuffles each symbol's neighbour counts aggregated by
class, and writes only the new class assignments. These are broadcast one shard at a time, so memory
use does not grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chromaloom.llm.batches import group_batches_by_key, runs, slice_by_weight
from chromaloom.llm.bigram_tiles import TileLayout, pack, unpack
from chromaloom.llm.frames import store
from chromaloom.utils.sql import aggregate, union
from chromaloom.utils.workspace import drop_work_table

MAX_CLASSES = 127

# Clustering has converged once a pass over all blocks gains less than this many nats per token.
_MIN_GAIN = 0.003
# Symbols that together cover at most this fraction of the tokens barely interact, so they are evaluated as one batch.
_MAX_BATCH_SHARE = 0.001
_SYMBOLS_PER_BATCH = 64
# Each row for a block sets one of these columns: neighbour counts by class, intra-block bigrams, or class assignments.
_CONTEXTS = "contexts binary"
_INNER = "inner binary"
_CLASSES = "classes array<tinyint>"


@dataclass(frozen=True)
class Clustering:
    """The class (`own`) of each `symbol`, the class bigram counts, and the log-likelihood after each accepted round."""

    classes: DataFrame
    class_bigrams: np.ndarray
    likelihoods: list[float]


def exchange_classes(
    tiles: DataFrame, tiling: TileLayout, n_classes: int, max_rounds: int
) -> Clustering:
    """Cluster the symbols of the materialized `tiles`. Class 0 is reserved for symbol 0, the text boundary."""
    size = tiling.block_symbols
    symbols_expr = f"sequence(id * {size}, (id + 1) * {size} - 1)"
    round_robin_expr = f"transform({symbols_expr}, symbol -> tinyint(if(symbol = 0, 0, 1 + symbol % {n_classes - 1})))"
    classes = store(
        tiles.sparkSession.range(tiling.n_blocks).selectExpr(
            "id AS block", f"{round_robin_expr} AS classes"
        )
    )
    intra_bigrams = store(
        tiles.mapInArrow(
            partial(_extract_intra_block_bigrams, tiling=tiling),
            f"block long, {_INNER}",
        )
    )
    blocks = _with_context_counts(classes, tiles, tiling, n_classes)
    class_bigrams = _count_class_bigrams(blocks, tiling, n_classes)
    likelihoods = [log_likelihood(class_bigrams)]
    n_groups = 1

    for round_index in range(max_rounds):
        is_active = f"block % {n_groups} = {round_index % n_groups}"
        active_blocks = _partition_by_block(
            blocks.unionByName(intra_bigrams, allowMissingColumns=True).filter(
                is_active
            ),
            tiling,
        )
        reassigned = active_blocks.mapInArrow(
            partial(_reassign_classes, size=size, class_bigrams=class_bigrams),
            f"block long, {_CLASSES}",
        )
        candidate_classes = store(union(reassigned, classes.filter(f"NOT {is_active}")))
        candidate_blocks = _with_context_counts(
            candidate_classes, tiles, tiling, n_classes
        )
        candidate_bigrams = _count_class_bigrams(candidate_blocks, tiling, n_classes)
        if log_likelihood(candidate_bigrams) < likelihoods[-1]:
            drop_work_table(candidate_classes)
            n_groups = min(2 * n_groups, tiling.n_blocks)
            continue
        drop_work_table(classes)
        classes = candidate_classes
        blocks = candidate_blocks
        class_bigrams = candidate_bigrams
        likelihoods.append(log_likelihood(class_bigrams))
        if (
            len(likelihoods) > n_groups
            and likelihoods[-1] - likelihoods[-1 - n_groups]
            <= _MIN_GAIN * tiling.n_tokens
        ):
            break
    exploded = classes.selectExpr("block", "posexplode(classes) AS (place, own)")
    symbol_classes = exploded.selectExpr(
        f"block * {size} + place AS symbol", "int(own) AS own"
    )
    return Clustering(symbol_classes, class_bigrams, likelihoods)


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log-likelihood."""
    return float(
        _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()
    )


def find_best_classes(
    class_bigrams: np.ndarray,
    current: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return each symbol's maximum-likelihood class, with all other symbols fixed. Ties keep the `current` class.

    `self_loops` counts how often a symbol follows itself; `successors` and `predecessors` count its other
    neighbours by class.
    """
    membership = np.eye(len(class_bigrams))[current]
    intra_class = successors + predecessors + self_loops[:, None]
    frequencies = (successors.sum(axis=1) + self_loops)[:, None]
    diagonal = class_bigrams.diagonal() - membership * intra_class
    totals = class_bigrams.sum(axis=1) - membership * frequencies
    gains = (
        _x_log_x(diagonal + intra_class)
        - _x_log_x(diagonal)
        - 2 * (_x_log_x(totals + frequencies) - _x_log_x(totals))
    )
    for matrix, neighbours, opposite in (
        (class_bigrams.T, successors, predecessors),
        (class_bigrams, predecessors, successors),
    ):
        # For each (symbol, neighbour class) pair, take that class's bigram counts minus the symbol's contribution.
        symbols, classes = np.nonzero(neighbours)
        pairs = np.arange(len(symbols))
        counts = neighbours[symbols, classes]
        remaining = matrix[classes]
        remaining[pairs, current[symbols]] -= counts
        same_class = symbols[classes == current[symbols]]
        remaining[classes == current[symbols]] -= (
            opposite[same_class] + membership[same_class] * self_loops[same_class, None]
        )
        deltas = _x_log_x(remaining + counts[:, None]) - _x_log_x(remaining)
        deltas[pairs, classes] = 0
        run_starts, _ = runs(symbols)
        gains[symbols[run_starts]] += np.add.reduceat(deltas, run_starts)
    best = 1 + gains[:, 1:].argmax(axis=1)
    rows = np.arange(len(current))
    return np.where(
        (gains[rows, best] > gains[rows, current] + 1e-6) & (current > 0), best, current
    )


def exchange_block(
    class_bigrams: np.ndarray,
    classes: np.ndarray,
    contexts: np.ndarray,
    intra_bigrams: np.ndarray,
) -> np.ndarray:
    """Run one exchange pass over a block's symbols and return their new classes. No move lowers the likelihood.

    `contexts` holds each symbol's successor and predecessor counts by class, and `intra_bigrams` the bigram
    counts within the block.
    """
    classes = classes.copy()
    one_hot = np.eye(len(class_bigrams))
    moves = np.zeros((len(classes), len(class_bigrams)))
    token_budget = int(_MAX_BATCH_SHARE * class_bigrams.sum()) + 1
    observed = np.flatnonzero(frequencies := contexts[:, 0].sum(axis=1))
    pending = [
        observed[batch]
        for batch in slice_by_weight(
            frequencies[observed] + token_budget // _SYMBOLS_PER_BATCH, token_budget
        )
    ][::-1]
    while pending:
        batch = pending.pop()
        current = classes[batch]
        self_loops = intra_bigrams[batch, batch]
        processed = slice(batch[0])
        successors = (
            contexts[batch, 0] + intra_bigrams[batch, processed] @ moves[processed]
        )
        predecessors = (
            contexts[batch, 1] + intra_bigrams[processed, batch].T @ moves[processed]
        )
        self_counts = one_hot[current] * self_loops[:, None]
        best = find_best_classes(
            class_bigrams,
            current,
            successors - self_counts,
            predecessors - self_counts,
            self_loops,
        )
        if (best == current).all():
            continue
        delta = one_hot[best] - one_hot[current]
        updated_bigrams = (
            class_bigrams
            + delta.T @ successors
            + predecessors.T @ delta
            + delta.T @ intra_bigrams[np.ix_(batch, batch)] @ delta
        )
        if log_likelihood(updated_bigrams) > log_likelihood(class_bigrams):
            class_bigrams, classes[batch], moves[batch] = updated_bigrams, best, delta
        elif len(batch) > 1:
            pending += np.array_split(batch, 2)[::-1]
    return classes


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _with_context_counts(
    classes: DataFrame, tiles: DataFrame, tiling: TileLayout, n_classes: int
) -> DataFrame:
    """Union `classes` with one row per tile that holds its symbols' neighbour counts aggregated by class."""

    def count_contexts(
        batches: Iterator[pa.RecordBatch], shard_classes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for block, packed in (
            tile
            for batch in batches
            for tile in zip(batch["block"].to_pylist(), batch["cells"])
        ):
            cells, counts = unpack(packed)
            rows, neighbours = np.divmod(cells, tiling.shard_symbols)
            totals = np.bincount(
                rows * n_classes + shard_classes[neighbours], counts
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "block": [block],
                    "contexts": [pack(np.flatnonzero(totals), totals[totals > 0])],
                }
            )

    result = classes
    for shard in range(tiling.n_shards):
        shard_table = classes.filter(
            f"block div {tiling.shard_symbols // tiling.block_symbols} = {shard}"
        ).toArrow()
        count_fn = partial(
            count_contexts,
            shard_classes=shard_table.sort_by("block")["classes"]
            .combine_chunks()
            .flatten()
            .to_numpy(),
        )
        context_counts = tiles.filter(f"shard = {shard}").mapInArrow(
            count_fn, f"block long, {_CONTEXTS}"
        )
        result = result.unionByName(context_counts, allowMissingColumns=True)
    return result


def _extract_intra_block_bigrams(
    batches: Iterator[pa.RecordBatch], tiling: TileLayout
) -> Iterator[pa.RecordBatch]:
    size = tiling.block_symbols
    for batch in batches:
        for block, shard, packed in zip(
            batch["block"].to_pylist(), batch["shard"].to_pylist(), batch["cells"]
        ):
            cells, counts = unpack(packed)
            rows, neighbours = np.divmod(cells, tiling.shard_symbols)
            neighbours += shard * tiling.shard_symbols - block * size
            in_block = (rows % 2 == 0) & (neighbours >= 0) & (neighbours < size)
            intra_bigrams = pack(
                rows[in_block] // 2 * size + neighbours[in_block], counts[in_block]
            )
            yield pa.record_batch({"block": [block], "inner": [intra_bigrams]})


def _partition_by_block(df: DataFrame, tiling: TileLayout) -> DataFrame:
    n_partitions = min(tiling.n_blocks, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartitionById(
        n_partitions, df["block"].cast("int")
    ).sortWithinPartitions("block")


def _aggregate_blocks(
    batches: Iterator[pa.RecordBatch], **shapes: tuple[int, ...]
) -> Iterator[tuple]:
    """Yield each block's id, its classes, and the sums of its packed columns as arrays of the given shapes."""
    for block_batches in group_batches_by_key(batches, "block"):
        sums = {name: np.zeros(shape) for name, shape in shapes.items()}
        classes = []
        for batch in block_batches:
            classes += batch["classes"].flatten().to_pylist()
            for name, total in sums.items():
                for cells, counts in map(unpack, batch[name].drop_null()):
                    total.ravel()[cells] += counts
        yield batch["block"][0].as_py(), np.array(classes), *sums.values()


def _count_class_bigrams(
    blocks: DataFrame, tiling: TileLayout, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_classes, n_classes))
        for _, classes, contexts in _aggregate_blocks(
            batches, contexts=(tiling.block_symbols, 2, n_classes)
        ):
            total += np.eye(n_classes)[classes].T @ contexts[:, 0]
        yield pa.record_batch(
            {"cell": np.arange(total.size), "n": total.ravel().astype(np.int64)}
        )

    cells = aggregate(
        _partition_by_block(blocks, tiling).mapInArrow(
            count_partition, "cell long, n long"
        ),
        ["cell"],
        n="sum(n)",
    )
    return (
        cells.toArrow()
        .sort_by("cell")["n"]
        .to_numpy()
        .reshape(n_classes, n_classes)
        .astype(float)
    )


def _reassign_classes(
    batches: Iterator[pa.RecordBatch], size: int, class_bigrams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block, *block_arrays in _aggregate_blocks(
        batches, contexts=(size, 2, len(class_bigrams)), inner=(size, size)
    ):
        yield pa.record_batch(
            {
                "block": [block],
                "classes": [
                    exchange_block(class_bigrams, *block_arrays).astype(np.int8)
                ],
            }
        )
