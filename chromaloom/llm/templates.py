"""Convert texts to templates by masking numbers, names and units with typed placeholders.

The masked values are kept separately. There are three masking modes, called readings:

- *literal* has no placeholders and finds case-insensitive copies.
- *cased* treats capitalised words as names, even at the start of a sentence, so that a passage
  yields the same template wherever it appears.
- *caseless* treats any word that never appears in lower case in the benchmark as a name, so that
  substituted names are also recognised in lower-cased text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from chromaloom.llm.batches import (
    EncodedWords,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen
""".split()
# Units of length, mass, volume, time, money, speed, proportion and temperature. Plurals in -s also match.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yard mile
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml milliliter millilitre liter litre cup pint quart gallon
    sec second min minute hr hour day week month year
    cent dollar euro usd eur
    mph kph percent degree celsius fahrenheit
""".split()

NUMBER, UNIT, NAME = 1, 2, 3
# Number of hash bits used to index the bitset of the benchmark's lower-case words.
WORD_BITS = 26
# Numbers, unit symbols and characters of scripts written without spaces are separate tokens.
# Any other non-letter is only a delimiter.
_TOKEN_BREAK = (
    r"(\pN+(?:[.,:/]\pN+)*|[\p{Sc}%\p{Han}\p{Hiragana}\p{Katakana}]|°[CF]?)|[^\pL\pM]"
)
_HASH_BASE = 0x9E3779B97F4A7C15


class Tokens:
    """A tokenized batch of texts, with the type and lower-case hash of each distinct token."""

    def __init__(self, texts: pa.Array) -> None:
        raw_words = EncodedWords.of(texts)
        self.words = raw_words.rewritten(
            pc.replace_substring_regex(raw_words.vocabulary, _TOKEN_BREAK, r" \1 ")
        )
        vocabulary = self.words.vocabulary
        lowered = pc.utf8_lower(vocabulary)

        def match_tokens(pattern: str, words: list[str]) -> np.ndarray:
            in_word_list = pc.is_in(lowered, pa.array(words, lowered.type))
            return pc.or_(
                pc.match_substring_regex(vocabulary, pattern), in_word_list
            ).to_numpy(zero_copy_only=False)

        is_unit = match_tokens(
            r"^[\p{Sc}%°]", [*UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)]
        )
        conditions = [
            match_tokens(r"^\pN", NUMBER_WORDS),
            is_unit,
            match_tokens(r"^\p{Lu}.*\p{Ll}", []),
        ]
        self._kinds = np.select(conditions, [NUMBER, UNIT, NAME]).astype(np.uint8)
        token_bytes = lowered.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        self._values = np.fromiter(
            map(xxh64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )
        self._addresses = (self._values >> (64 - WORD_BITS)).astype(np.int64)

    def plain_words(self) -> np.ndarray:
        """Return the bitset indices of words that are not capitalised, numbers or units."""
        return self._addresses[self._kinds == 0]

    def readings(self, plain_word_bitset: np.ndarray) -> Iterator[Template]:
        """Yield the literal, cased and caseless templates, given a bitset of the benchmark's `plain_words`."""
        is_plain = plain_word_bitset[self._addresses >> 6] >> (self._addresses & 63) & 1
        caseless_types = np.where(
            np.isin(self._kinds, (NUMBER, UNIT)), self._kinds, NAME * (1 - is_plain)
        ).astype(np.uint8)
        values = self._values[self.words.codes]
        hasher = _PolynomialHasher(len(self.words.codes))
        for reading, token_types in enumerate(
            (0 * self._kinds, self._kinds, caseless_types)
        ):
            yield Template(
                reading, self.words, values, token_types[self.words.codes], hasher
            )


class _PolynomialHasher:
    """Computes polynomial hashes of arbitrary ranges of a sequence from its prefix sums."""

    def __init__(self, length: int) -> None:
        self._rising, self._falling = (
            np.full(length, b, np.uint64).cumprod()
            for b in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.zeros(1, np.uint64), (values * self._rising[: len(values)]).cumsum()]
        )

    def between(
        self,
        prefix_sums: np.ndarray,
        starts: np.ndarray | slice,
        stops: np.ndarray | slice,
    ) -> np.ndarray:
        return (prefix_sums[stops] - prefix_sums[starts]) * self._falling[starts]


class Template:
    """A batch of texts under one masking mode.

    Each template *element* is either a literal token or a slot: a masked run of tokens of the same type.
    """

    def __init__(
        self,
        reading: int,
        words: EncodedWords,
        values: np.ndarray,
        token_types: np.ndarray,
        hasher: _PolynomialHasher,
    ) -> None:
        is_start = np.ones(len(token_types) + 1, bool)
        is_start[1:-1] = (token_types[1:] == 0) | (token_types[1:] != token_types[:-1])
        is_start[words.offsets] = True
        self.reading = reading
        self._values = values
        self._hasher = hasher
        # Token offset of each element, and element offset of each text. Both arrays end with the total count.
        self.first_tokens = np.flatnonzero(is_start)
        self.offsets = np.searchsorted(self.first_tokens, words.offsets)
        token_types = token_types[is_start[:-1]]
        self.is_slot = token_types > 0
        self._sums = hasher.sums(
            np.where(self.is_slot, token_types, values[is_start[:-1]])
        )

    def hashes(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Hash the given windows of elements, with slots replaced by placeholders."""
        hashes = self._hasher.between(self._sums, starts, stops) + np.uint64(
            self.reading
        )
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_HASH_BASE)
        return hashes

    def rows_of(self, element_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, element_indices, "right") - 1

    def describe(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return the template hash, position in the text and slot values of each window as columns."""
        element_indices = concat_ranges(starts, stops - starts)
        n_slots = np.diff(
            lengths_to_offsets(self.is_slot[element_indices])[
                lengths_to_offsets(stops - starts)
            ]
        )
        return {
            "template": self.hashes(starts, stops).view(np.int64),
            "position": starts - self.offsets[self.rows_of(starts)],
            "slots": to_list_array(
                self.slot_values(element_indices[self.is_slot[element_indices]]),
                n_slots,
            ),
        }

    def slot_values(self, slots: np.ndarray) -> np.ndarray:
        """Hash the tokens in each of the given slots."""
        sizes = self.first_tokens[slots + 1] - self.first_tokens[slots]
        positions = concat_ranges(0 * sizes, sizes).astype(np.uint64)
        weighted = self._values[concat_ranges(self.first_tokens[slots], sizes)] * (
            2 * positions + 1
        )
        return np.add.reduceat(weighted, lengths_to_offsets(sizes)[:-1]).view(np.int64)
