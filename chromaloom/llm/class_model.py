"""Text scoring with a class-based bigram language model (Brown et al. 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Every training word is counted, and its emission probability uses its own count. For clustering, each
frequent word gets a dedicated *symbol*. Unseen words, and words too rare to cluster by context, share
a symbol chosen by hashing their suffix. Exchange clustering assigns the symbols to classes.

The number of symbols is unbounded. Tasks cache the symbols of the most frequent words, and bigrams
with any other frequent word are resolved by a join, in both training and scoring. Symbol ids are
assigned independently of the cache, so its size does not affect classes or scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloom.llm.batches import EncodedWords, blocks, to_list_array
from chromaloom.llm.bigram_tiles import TILE_FIELDS, TileLayout, merge_tiles
from chromaloom.llm.exchange import MAX_CLASSES, exchange_classes
from chromaloom.llm.frames import (
    with_join_hint,
    skew_aware_left_join,
    store,
    sum_count_vectors,
    select_texts,
)
from chromaloom.utils.scans import number_keys
from chromaloom.utils.sizing import create_local_df
from chromaloom.utils.sql import aggregate, assign, union
from chromaloom.utils.workspace import drop_work_table

# End-of-text token, also the context of a text's first word. Words are never empty, so it cannot collide with one.
END = ""
# Additive smoothing for every word, one unknown word per class, and every class bigram.
SMOOTHING = 0.5
# Limits on the number and byte length of words whose counts and classes tasks cache. Other words need a join.
_CACHED_WORDS = 2**18
_CACHED_WORD_BYTES = 64
_ENDING_LENGTH = 3
_BATCHES_PER_TILING = 64
# Maximum size of the bitmap that tasks use to detect uncached frequent words, with one bit set per word.
_MAX_MAP_BYTES = 2**24
# Schema for a bigram's symbols or classes. Where a word is non-null, a join may override its suffix-based fallback.
_STEP = "first long, second long, first_word string, second_word string"


@dataclass(frozen=True)
class SymbolTable:
    """Maps words to symbols: one for each of the cached `words`, END first, followed by the suffix hash buckets."""

    words: pa.Array
    n_endings: int
    # Bitmap, indexed by CRC-32, of the words whose symbols must be looked up with a join.
    joined_bits: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.words) + self.n_endings

    def of(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -_ENDING_LENGTH).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
            np.int64,
        )
        suffix_symbols = (
            len(self.words) + hashes[suffixes.indices.to_numpy()] % self.n_endings
        )
        word_symbols = (
            pc.index_in(words, self.words.cast(words.type)).fill_null(-1).to_numpy()
        )
        return np.where(word_symbols < 0, suffix_symbols, word_symbols)

    def open_steps(
        self, tokens: EncodedWords, vocab_symbols: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the end positions of the bigrams that may need a join, and those bigrams with the tokens' `values`.

        `vocab_symbols` holds the cached symbol of each vocabulary entry.
        """
        may_need_join = np.zeros(len(vocab_symbols), bool)
        if self.joined_bits is not None:
            uncached = np.flatnonzero(vocab_symbols >= len(self.words))
            word_bytes = (
                tokens.vocabulary.take(uncached)
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            bits = np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(uncached)) % (
                64 * len(self.joined_bits)
            )
            may_need_join[uncached] = self.joined_bits[bits >> 6] >> (bits & 63) & 1
        is_unresolved = may_need_join[tokens.codes]
        ends = np.flatnonzero(is_unresolved | np.roll(is_unresolved, 1))
        words = [
            tokens.vocabulary.take(
                pa.array(tokens.codes[idx], mask=~is_unresolved[idx])
            )
            for idx in (ends - 1, ends)
        ]
        columns = [
            values[ends - 1],
            values[ends],
            *(column.cast(pa.string()) for column in words),
        ]
        return ends, pa.record_batch(
            columns, names=["first", "second", "first_word", "second_word"]
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `word_counts` is a (word, n) work table, and `commonest` a bounded cache of its top words.

    `classes` holds the class of each cached symbol. `joined` maps each uncached frequent `word`, if any, to its
    class (`own`). `likelihoods` is the likelihood history of the clustering.
    """

    word_counts: DataFrame
    commonest: pa.Table
    symbols: SymbolTable
    classes: np.ndarray
    class_bigrams: np.ndarray
    words_per_class: np.ndarray
    joined: DataFrame | None
    likelihoods: list[float]

    @property
    def n_tokens(self) -> int:
        return int(self.class_bigrams.sum())

    @property
    def step_scores(self) -> np.ndarray:
        """Return log10(transition probability / emission denominator) for each class bigram."""
        class_counts = self.class_bigrams.sum(axis=1)
        transitions = (self.class_bigrams + SMOOTHING) / (
            class_counts[:, None] + SMOOTHING * len(class_counts)
        )
        vocab_sizes = np.concatenate([[1], self.words_per_class[1:] + 1])
        return np.log10(transitions / (class_counts + SMOOTHING * vocab_sizes))


def train_class_model(
    documents: DataFrame,
    n_classes: int = 48,
    min_word_count: int = 20,
    n_endings: int = 1024,
    rounds: int = 12,
) -> ClassModel:
    """Count the words and bigrams in `documents`, then cluster until convergence or for at most `rounds` iterations.

    Texts are split on ASCII whitespace and A-Z is lowercased. Every row is counted, including duplicates,
    and long texts are not truncated. Null texts are treated as empty. Empty input gives a model with an
    empty vocabulary. Words seen at least `min_word_count` times are clustered individually.
    """
    if not 2 <= n_classes <= MAX_CLASSES or n_endings < 1:
        raise ValueError(
            f"the model needs from 2 to {MAX_CLASSES} classes, and a symbol for endings"
        )
    texts = select_texts(documents).select("text")
    word_counts = store(
        aggregate(
            texts.mapInArrow(_count_words, "word string, n long"), ["word"], n="sum(n)"
        )
    )
    top_words, is_cached = _split_vocabulary(word_counts)

    # END is symbol 0, followed by the suffix buckets and then the frequent words by descending count.
    frequent_df = assign(
        word_counts.filter((F.col("n") >= min_word_count) & (F.col("word") != END)),
        fewer="-n",
    )
    ranked_df = assign(
        number_keys(frequent_df, ["fewer", "word"], "rank")[0],
        symbol=f"{1 + n_endings}L + rank",
    )
    cached = ranked_df.filter(is_cached).select("word", "symbol").toArrow()
    uncached_df = ranked_df.filter(f"NOT ({is_cached})")
    n_uncached = uncached_df.count()
    words = pa.array([END, *cached["word"].to_pylist()])
    symbols = SymbolTable(
        words,
        n_endings,
        _build_word_bitmap(uncached_df, n_uncached) if n_uncached else None,
    )
    symbol_ids = np.concatenate(
        [[0], cached["symbol"].to_numpy(), 1 + np.arange(n_endings)]
    )

    tiling = TileLayout.of(
        len(symbols) + n_uncached, word_counts.selectExpr("sum(n)").first()[0] or 0
    )
    partial_tiles = texts.mapInArrow(
        partial(
            _count_cached_bigrams, symbols=symbols, numbers=symbol_ids, tiling=tiling
        ),
        TILE_FIELDS,
    )
    if n_uncached:
        partial_tiles = union(
            partial_tiles,
            _count_unresolved_bigrams(texts, symbols, symbol_ids, uncached_df, tiling),
        )
    tiles = merge_tiles(partial_tiles)
    clustering = exchange_classes(tiles, tiling, n_classes, rounds)
    drop_work_table(tiles)

    uncached_classes_df = None
    cached_classes_df = clustering.classes
    if n_uncached:
        uncached_classes_df = store(
            uncached_df.join(clustering.classes.hint("merge"), "symbol").select(
                "word", "n", "own"
            )
        )
        cached_classes_df = clustering.classes.join(
            uncached_df.hint("merge"), "symbol", "left_anti"
        )
    assignments = cached_classes_df.toArrow().sort_by("symbol")
    classes = (
        assignments["own"]
        .to_numpy()
        .astype(np.int64)[np.searchsorted(assignments["symbol"], symbol_ids)]
    )
    words_per_class = _count_words_per_class(
        word_counts, symbols, classes, uncached_classes_df, n_classes
    )
    return ClassModel(
        word_counts,
        top_words,
        symbols,
        classes,
        clustering.class_bigrams,
        words_per_class,
        uncached_classes_df,
        clustering.likelihoods,
    )


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, unigram_score, score, perplexity) for every row.

    `score` is the log10 probability of the words and the trailing END, and `unigram_score` is the
    same without classes or context. `n_known` counts the tokens seen in training. A null or empty
    text is scored as END alone, and long texts are not truncated. Duplicate rows are each scored.
    Other columns are ignored, and empty input gives an empty result.
    """
    partial_scores = store(
        _score_cached(select_texts(documents), model).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    uncached_counts = partial_scores.selectExpr(
        "row", "inline(arrays_zip(other_words, other_uses)) AS (word, uses)"
    )
    uncached_scores = aggregate(
        skew_aware_left_join(
            uncached_counts, model.word_counts, "word", "n", "row", "octet_length(word)"
        ).filter("n IS NOT NULL"),
        ["row"],
        other_known="sum(uses)",
        other_gain=f"sum(uses * log10(1 + double(n) / {SMOOTHING}))",
    )
    scores_df = assign(
        partial_scores.join(uncached_scores, "row", "left"),
        n_known="n_known + coalesce(other_known, 0)",
        log_counts="log_counts + coalesce(other_gain, 0)",
    )
    if model.joined is not None:
        scores_df = scores_df.join(
            _score_unresolved_bigrams(partial_scores, model), "row", "left"
        )
        scores_df = assign(
            scores_df, log_steps="log_steps + coalesce(log_open_steps, 0)"
        )
    unigram_total = model.n_tokens + SMOOTHING * (
        float(model.words_per_class.sum()) + 1
    )
    return scores_df.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"log_counts - n_tokens * log10({unigram_total!r}D) AS unigram_score",
        "log_counts + log_steps AS score",
        "pow(10, -(log_counts + log_steps) / n_tokens) AS perplexity",
    )


def _split_vocabulary(word_counts: DataFrame) -> tuple[pa.Table, str]:
    """Return the top words that fit the cache, by descending count, and a SQL predicate that selects them.

    The cutoff comes from a histogram of counts, and only complete buckets are cached. A sort with a limit
    would send every partition's top rows to a single task.
    """
    bucket_expr = "floor(8 * ln(n))"
    bucketed_df = assign(
        word_counts.filter(f"octet_length(word) <= {_CACHED_WORD_BYTES}"),
        band=bucket_expr,
    )
    histogram = sorted(
        aggregate(bucketed_df, ["band"], n_words="count(*)").collect(), reverse=True
    )
    running_totals = accumulate(row.n_words for row in histogram)
    cutoff = next(
        (
            row.band
            for row, total in zip(histogram, running_totals)
            if total > _CACHED_WORDS
        ),
        -1,
    )
    top_words = bucketed_df.filter(f"band > {cutoff}").select("word", "n").toArrow()
    is_cached = (
        f"octet_length(word) <= {_CACHED_WORD_BYTES} AND {bucket_expr} > {cutoff}"
    )
    return top_words.sort_by([("n", "descending"), ("word", "ascending")]), is_cached


def _build_word_bitmap(words: DataFrame, n_words: int) -> np.ndarray:
    bitmap = np.zeros(min(4 * n_words, _MAX_MAP_BYTES // 8), np.int64)
    hashed_df = assign(
        assign(words, bit=f"crc32(binary(word)) % {64 * len(bitmap)}"),
        address="bit >> 6",
    )
    bitmasks = aggregate(
        hashed_df, ["address"], bits="bit_or(shiftleft(1L, int(bit & 63)))"
    ).toArrow()
    bitmap[bitmasks["address"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def _count_words_per_class(
    word_counts: DataFrame,
    symbols: SymbolTable,
    classes: np.ndarray,
    uncached_classes_df: DataFrame | None,
    n_classes: int,
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        joined_classes = batch["own"].fill_null(-1).to_numpy()
        return np.bincount(
            np.where(
                joined_classes < 0, classes[symbols.of(batch["word"])], joined_classes
            ),
            minlength=n_classes,
        )

    if uncached_classes_df is None:
        return sum_count_vectors(assign(word_counts, own="-1"), count_batch, n_classes)
    lookup_df = with_join_hint(
        uncached_classes_df.select("word", "own"), "octet_length(word)"
    )
    return sum_count_vectors(
        word_counts.join(lookup_df, "word", "left"), count_batch, n_classes
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split each text into lowercase words and append END."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return EncodedWords(
        vocabulary,
        codes,
        np.repeat(np.arange(len(texts)), words.lengths + 1),
        len(texts),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tokenized = (_tokenize(block["text"]) for block in blocks([batch]))
        counts = pa.concat_tables(
            pa.table({"word": tokens.vocabulary, "n": np.bincount(tokens.codes)})
            for tokens in tokenized
        )
        totals = counts.group_by("word", use_threads=False).aggregate([("n", "sum")])
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


def _count_cached_bigrams(
    batches: Iterator[pa.RecordBatch],
    symbols: SymbolTable,
    numbers: np.ndarray,
    tiling: TileLayout,
) -> Iterator[pa.RecordBatch]:
    """Yield partial count tiles for the bigrams that need no join. `numbers` maps cached symbols to global ids."""
    for block in blocks(batches):
        tokens = _tokenize(block["text"])
        token_symbols = numbers[vocab_symbols := symbols.of(tokens.vocabulary)][
            tokens.codes
        ]
        unresolved_ends, _ = symbols.open_steps(tokens, vocab_symbols, token_symbols)
        # Every block ends with END, so np.roll wraps it around to precede the first word.
        yield tiling.tiles(
            np.delete(np.roll(token_symbols, 1), unresolved_ends),
            np.delete(token_symbols, unresolved_ends),
        )


def _count_unresolved_bigrams(
    texts: DataFrame,
    symbols: SymbolTable,
    numbers: np.ndarray,
    uncached_df: DataFrame,
    tiling: TileLayout,
) -> DataFrame:
    """Return partial count tiles for the remaining bigrams, after joining their symbols from `uncached_df`."""

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            vocab_symbols = symbols.of((tokens := _tokenize(block["text"])).vocabulary)
            yield symbols.open_steps(
                tokens, vocab_symbols, numbers[vocab_symbols][tokens.codes]
            )[1]

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bigrams in map(
            pa.Table.from_batches, batched(batches, _BATCHES_PER_TILING)
        ):
            yield tiling.tiles(
                bigrams["first"].to_numpy(), bigrams["second"].to_numpy()
            )

    bigrams_df = store(
        texts.mapInArrow(extract_bigrams, _STEP).withColumn(
            "step_no", F.monotonically_increasing_id()
        )
    )
    return (
        _resolve_bigrams(bigrams_df, uncached_df, "symbol", "step_no")
        .select("first", "second")
        .mapInArrow(count_bigrams, TILE_FIELDS)
    )


def _resolve_bigrams(
    bigrams_df: DataFrame, lookup_df: DataFrame, value: str, salt_col: str
) -> DataFrame:
    """Replace each side of the materialized `bigrams_df` with its word's `value` in `lookup_df`, where one exists."""
    for side in ("first", "second"):
        join_key = f"{side}_word"
        right_df = lookup_df.selectExpr(
            f"word AS {join_key}", "n AS weight", f"{value} AS found"
        )
        joined_df = skew_aware_left_join(
            bigrams_df.filter(f"{join_key} IS NOT NULL"),
            right_df,
            join_key,
            "weight",
            salt_col,
            f"octet_length({join_key})",
        )
        resolved_df = assign(joined_df, **{side: f"coalesce(found, {side})"}).drop(
            "weight", "found"
        )
        bigrams_df = union(bigrams_df.filter(f"{join_key} IS NULL"), resolved_df)
    return bigrams_df


def _score_unresolved_bigrams(partial: DataFrame, model: ClassModel) -> DataFrame:
    bigrams_df = _resolve_bigrams(
        partial.selectExpr("row", "inline(open_steps)"), model.joined, "own", "row"
    )
    score_rows = [
        (*class_pair, float(score))
        for class_pair, score in np.ndenumerate(model.step_scores)
    ]
    scores_df = create_local_df(
        partial.sparkSession, score_rows, "first long, second long, score double"
    )
    return aggregate(
        bigrams_df.join(F.broadcast(scores_df), ["first", "second"]),
        ["row"],
        log_open_steps="sum(score)",
    )


def _score_cached(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Score each text using only the cached words, and list its uncached words and unresolved bigrams."""
    cached_words = model.commonest["word"].combine_chunks()
    cached_counts = model.commonest["n"].to_numpy()
    symbols = model.symbols
    classes = model.classes
    transition_scores = model.step_scores

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tokens = _tokenize(block["text"])
            counts = np.append(cached_counts, 0)[tokens.places_in(cached_words)]
            token_classes = classes[vocab_symbols := symbols.of(tokens.vocabulary)][
                tokens.codes
            ]
            unresolved_ends, unresolved = symbols.open_steps(
                tokens, vocab_symbols, token_classes
            )
            bigram_scores = transition_scores[np.roll(token_classes, 1), token_classes]
            bigram_scores[unresolved_ends] = 0
            is_cached = (counts > 0)[tokens.codes]
            uncached_keys, uncached_counts = np.unique(
                tokens.rows[~is_cached] << 32 | tokens.codes[~is_cached],
                return_counts=True,
            )
            n_uncached = np.bincount(uncached_keys >> 32, minlength=len(block))
            columns = {
                "doc_id": block["doc_id"],
                "n_tokens": tokens.lengths,
                "n_known": tokens.sum_per_text(is_cached).astype(np.int64),
                "log_counts": tokens.sum_per_text(
                    np.log10(counts + SMOOTHING)[tokens.codes]
                ),
                "log_steps": tokens.sum_per_text(bigram_scores),
                "other_words": to_list_array(
                    tokens.vocabulary.take(uncached_keys & (2**32 - 1)), n_uncached
                ),
                "other_uses": to_list_array(uncached_counts, n_uncached),
                "open_steps": to_list_array(
                    unresolved.to_struct_array(),
                    np.bincount(tokens.rows[unresolved_ends], minlength=len(block)),
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double, "
        f"other_words array<string>, other_uses array<long>, open_steps array<struct<{_STEP}>>",
    )
