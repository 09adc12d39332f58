"""Vectorised text utilities for small batches on executors. Null texts are treated as empty strings."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F

# Intermediate arrays are about 50x the size of the input text, so limit how much a task processes at once.
SLICE_BYTES = 512 * 1024

GAP, LETTER, DIGIT, SIGN = range(4)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split the array into slices of about ``max_bytes``. A single text is never split, regardless of size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, processing each batch in size-bounded slices."""

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in slice_by_bytes(texts, SLICE_BYTES)
            ]
        )

    return process_batch(text.cast("string"))


def to_struct_array(**fields) -> pa.StructArray:
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the words as bytes and each word's text index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHashes:
    """Constant-time 64-bit polynomial hashes for any span of a sequence. Equal spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * self._powers(_HASH_MULTIPLIER, len(values)), out=self._sums[1:]
        )
        self._inverses = self._powers(pow(_HASH_MULTIPLIER, -1, 2**64), len(values))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


class Characters:
    """The code points of a batch of texts in one flat array, with a newline appended to each text."""

    def __init__(self, texts: pa.Array):
        encoded = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
        decoded = [text.decode(errors="replace") + "\n" for text in encoded]
        self.codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self.starts = np.cumsum([0, *map(len, decoded)])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def mapped(
        self,
        func: Callable[[str], int],
        dtype: type,
        positions: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Map ``func`` over all characters, or those at ``positions``, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        return lookup.take(self.codes[positions])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each position. ``positions`` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self.starts) - 1),
            np.diff(np.searchsorted(positions, self.starts)),
        )


def folded(character: str) -> int:
    """Return the first code point of the case-folded character."""
    return ord(character.casefold()[0])


def is_spelling(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


class Tokens:
    """Word, number and sign tokens for a batch of texts, with case-insensitive hashes.

    A word is a run of letters. A number is a run of digits, optionally separated by single periods or commas.
    Each character matching ``is_sign`` is its own token; all other characters are delimiters.
    """

    def __init__(self, texts: pa.Array, is_sign: Callable[[str], bool]):
        def classify_character(character: str) -> int:
            if is_sign(character):
                return SIGN
            return (
                LETTER
                if is_spelling(character)
                else DIGIT if character.isdecimal() else GAP
            )

        self.characters = Characters(texts)
        kinds = self.characters.mapped(classify_character, np.int8)
        codes = self.characters.codes
        between_digits = (
            np.flatnonzero((kinds[:-2] == DIGIT) & (kinds[2:] == DIGIT)) + 1
        )
        kinds[between_digits[np.isin(codes[between_digits], (ord("."), ord(",")))]] = (
            DIGIT
        )
        boundaries = np.append(
            np.flatnonzero(
                (np.diff(kinds, prepend=np.int8(GAP)) != 0) | (kinds == SIGN)
            ),
            len(kinds),
        )
        token_runs = np.flatnonzero(kinds[boundaries[:-1]] != GAP)
        self.starts = boundaries[token_runs]
        self.ends = boundaries[token_runs + 1]
        self.kinds = kinds[self.starts]
        self.owners = self.characters.owners(self.starts)
        self.hashes = SpanHashes(self.characters.mapped(folded, np.uint64)).between(
            self.starts, self.ends
        )

    def join(self, continuations: np.ndarray) -> None:
        """Merge each token in ``continuations`` (ascending indices) into the preceding token, in place."""
        heads = np.delete(np.arange(len(self.starts)), continuations)
        merged_indices = continuations - np.arange(1, len(continuations) + 1)
        tail_hashes = splitmix64(self.hashes[continuations])
        tail_ends = self.ends[continuations]
        self.starts, self.ends, self.kinds = (
            self.starts[heads],
            self.ends[heads],
            self.kinds[heads],
        )
        self.owners, self.hashes = self.owners[heads], self.hashes[heads]
        np.add.at(self.hashes, merged_indices, tail_hashes)
        np.maximum.at(self.ends, merged_indices, tail_ends)

    def spans(self, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
        """Return each token range's ``start`` and exclusive ``end`` as zero-based code point offsets in its text."""
        text_starts = self.characters.starts[self.owners[first]]
        return {
            "start": self.starts[first] - text_starts,
            "end": self.ends[last] - text_starts,
        }


class Lexicon:
    """A lookup from token to 1-based class ID. The first matching class is used; unknown tokens map to 0."""

    def __init__(
        self, classes: Sequence[Sequence[str]], is_sign: Callable[[str], bool]
    ):
        entries = [entry for members in classes for entry in members]
        class_ids = np.repeat(
            np.arange(1, len(classes) + 1, dtype=np.int8),
            [len(members) for members in classes],
        )
        tokens = Tokens(pa.array(entries, pa.string()), is_sign)
        is_full_entry = (
            tokens.ends - tokens.starts
            == np.array([len(entry) for entry in entries])[tokens.owners]
        )
        is_full_entry &= tokens.starts == tokens.characters.starts[tokens.owners]
        self._hashes, first_indices = np.unique(
            tokens.hashes[is_full_entry], return_index=True
        )
        self._numbers = class_ids[tokens.owners[is_full_entry]][first_indices]
        self._is_used = np.zeros(1 << 16, bool)
        self._is_used[self._hashes.astype(np.uint16)] = True

    def classes(self, tokens: Tokens) -> np.ndarray:
        candidates = np.flatnonzero(self._is_used.take(tokens.hashes.astype(np.uint16)))
        indices = np.searchsorted(self._hashes[:-1], tokens.hashes[candidates])
        class_ids = np.zeros(len(tokens.hashes), np.int8)
        class_ids[candidates] = np.where(
            self._hashes[indices] == tokens.hashes[candidates],
            self._numbers[indices],
            0,
        )
        return class_ids
