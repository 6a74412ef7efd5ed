"""Byte-level BPE encoding and decoding by merge replay.

Texts are encoded in bulk. Each task dictionary-encodes the words in its partition, applies the
merges once to the distinct words, and assembles each document's tokens from the result. The
vocabulary is the only shared data, so there is no shuffle.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from chromaloom.llm.batches import (
    BLOCK_BYTES,
    blocks,
    byte_view,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
)
from chromaloom.llm.frames import select_texts
from chromaloom.llm.merge_replay import MergeTable, replay_merges

# The pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A task flushes its buffer once the distinct words or the dictionary-encoded texts reach these sizes.
_MAX_WORD_BYTES = 4 * 2**20
_MAX_NUMBERED_BYTES = 32 * 2**20


def load_ranks(path: str | Path) -> MergeTable:
    """Read a `.tiktoken` file: one base64-encoded token per line, followed by its rank."""
    fields = Path(path).read_bytes().split()
    return MergeTable(
        {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
    )


def encode(
    documents: DataFrame,
    merge_table: MergeTable,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Return (doc_id, n_tokens, token_ids) for every row, encoding each match of `pattern` independently.

    Token ids are an array, or a binary of little-endian 32-bit integers if `packed`. `with_decoded`
    adds a `decoded` column with the output of `decode`, without a second round trip to Python. There
    are no special tokens. Null and empty texts yield no ids, long texts are not truncated, and duplicate
    rows are each encoded. Other columns are ignored, and empty input gives an empty result.
    """
    split_regex = regex.compile(pattern)
    if split_regex.groups:
        raise ValueError("the split pattern must not have capturing groups")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in _encode_blocks(blocks(batches), merge_table, split_regex):
            columns = {
                "doc_id": doc_ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "token_ids": _pack_token_ids(ids) if packed else ids,
            }
            yield pa.record_batch(
                columns
                | (
                    {"decoded": _decode_token_ids(ids, merge_table)}
                    if with_decoded
                    else {}
                )
            )

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return select_texts(documents).mapInArrow(
        encode_batches, schema + (", decoded binary" if with_decoded else "")
    )


def decode(encoded_df: DataFrame, merge_table: MergeTable) -> DataFrame:
    """Decode each row's `token_ids`, packed or unpacked, to bytes and return (doc_id, decoded).

    `decoded` is null if the list is null or contains a null or out-of-vocabulary id.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = (
                batch["token_ids"]
                if pa.types.is_list(batch["token_ids"].type)
                else _unpack_token_ids(batch["token_ids"])
            )
            for rows in slice_by_weight(
                ids.value_lengths().fill_null(0).to_numpy(), BLOCK_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "decoded": _decode_token_ids(ids[rows], merge_table),
                    }
                )

    return encoded_df.selectExpr("bigint(doc_id) AS doc_id", "token_ids").mapInArrow(
        decode_batches, "doc_id long, decoded binary"
    )


def _encode_blocks(
    block_iter: Iterator[pa.RecordBatch],
    merge_table: MergeTable,
    split_regex: regex.Pattern,
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield the document ids and token ids of each block. Blocks buffered together share one merge replay."""
    for first_block in block_iter:
        words, encoded_blocks = _dictionary_encode_words(
            chain([first_block], block_iter), split_regex
        )
        tokens = replay_merges(words, merge_table)
        for doc_ids, word_ids in encoded_blocks:
            word_tokens = tokens.take(word_ids.values)
            yield doc_ids, pa.ListArray.from_arrays(
                word_tokens.offsets.take(word_ids.offsets), word_tokens.values
            )


def _dictionary_encode_words(
    block_iter: Iterator[pa.RecordBatch], split_regex: regex.Pattern
) -> tuple[pa.Array, list[tuple[pa.Array, pa.ListArray]]]:
    """Consume blocks up to the size limits. Return the distinct words and each block's document ids and word ids."""
    word_to_id: dict[str, int] = defaultdict(count().__next__)
    words = pa.array([], pa.string())
    encoded_blocks = []
    encoded_bytes = 0
    for block in block_iter:
        split_texts = (split_regex.findall(text.as_py()) for text in block["text"])
        ids_per_text = [
            np.fromiter(map(word_to_id.__getitem__, text_words), np.int32)
            for text_words in split_texts
        ]
        word_ids = to_list_array(
            np.concatenate(ids_per_text), np.array([len(ids) for ids in ids_per_text])
        )
        # Copy the ids so that they do not keep the block's text buffers in memory.
        doc_ids = pa.concat_arrays([block["doc_id"]])
        encoded_blocks.append((doc_ids, word_ids))
        encoded_bytes += doc_ids.nbytes + word_ids.nbytes
        words = pa.concat_arrays(
            [words, pa.array(islice(word_to_id, len(words), None), pa.string())]
        )
        if words.nbytes >= _MAX_WORD_BYTES or encoded_bytes >= _MAX_NUMBERED_BYTES:
            break
    return words, encoded_blocks


def _decode_token_ids(ids: pa.ListArray, merge_table: MergeTable) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = merge_table.spellings.take(
        pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(merge_table.spellings))
        )
    )
    decoded = pc.binary_join(
        to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pc.if_else(ids.is_valid(), decoded, None)


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * ids.offsets.to_numpy()),
        pa.py_buffer(ids.values.to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = byte_view(packed)
    if (offsets % 4).any():
        raise ValueError("packed token ids must take four bytes each")
    return pa.ListArray.from_arrays(
        pa.array(offsets // 4, pa.int32()), data.view("<i4"), mask=packed.is_null()
    )
