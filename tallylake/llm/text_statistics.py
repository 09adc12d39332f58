"""Language-agnostic statistics for text quality filtering. All are 0 for a null or empty text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallylake.llm.text import (
    Characters,
    apply_in_slices,
    is_spelling,
    split_words,
    to_struct_array,
)

_CHARACTER_SHARES = (
    "space_share",
    "upper_share",
    "lower_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)
STATISTICS = (
    "characters",
    *_CHARACTER_SHARES,
    "words",
    "bytes_per_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "words_per_line",
    "distinct_line_share",
)

_SHORT_WORD_BYTES = 3


def text_statistics(text: Column) -> Column:
    """Return a struct column with one double field per entry in :data:`STATISTICS`."""
    return apply_in_slices(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def _character_class_index(character: str) -> int:
    """Return the index of the character's class in ``_CHARACTER_SHARES``."""
    predicates = (
        str.isspace,
        str.isupper,
        is_spelling,
        str.isdecimal,
        ".,;:?'\"()-’“”".__contains__,
    )
    return next(
        (index for index, predicate in enumerate(predicates) if predicate(character)),
        len(predicates),
    )


def _repetition_counts(
    value_ids: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct value count and the frequency of its most common value."""
    packed_keys, counts = np.unique(text_indices << 32 | value_ids, return_counts=True)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, packed_keys >> 32, counts)
    return np.bincount(packed_keys >> 32, minlength=num_texts), max_counts


def _compute_statistics(texts: pa.Array) -> pa.Array:
    num_texts = len(texts)
    characters = Characters(texts)
    lengths = np.diff(characters.starts)
    bins = np.repeat(
        np.arange(num_texts) * len(_CHARACTER_SHARES), lengths
    ) + characters.mapped(_character_class_index, np.int8)
    class_counts = np.bincount(
        bins, minlength=num_texts * len(_CHARACTER_SHARES)
    ).reshape(num_texts, -1)
    # Exclude the newline appended to each text.
    class_counts[:, 0] -= 1
    stats = {
        "characters": lengths - 1,
        **dict(zip(_CHARACTER_SHARES, class_counts.T / np.maximum(lengths - 1, 1))),
    }

    words, text_indices = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    word_sizes = pc.binary_length(words).to_numpy()
    stats["words"] = np.bincount(text_indices, minlength=num_texts)
    distinct_counts, top_word_counts = _repetition_counts(
        word_ids, text_indices, num_texts
    )
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    word_totals = {
        "bytes_per_word": np.bincount(text_indices, word_sizes, num_texts),
        "short_word_share": np.bincount(
            text_indices[word_sizes <= _SHORT_WORD_BYTES], minlength=num_texts
        ),
        "distinct_word_share": distinct_counts,
        "top_word_share": top_word_counts,
        "stutter_share": np.bincount(
            text_indices[1:][repeats_previous], minlength=num_texts
        ),
    }
    stats |= {
        name: total / np.maximum(stats["words"], 1)
        for name, total in word_totals.items()
    }

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
    text_indices = lines.value_parent_indices().to_numpy()[is_nonblank]
    line_counts = np.maximum(np.bincount(text_indices, minlength=num_texts), 1)
    distinct_counts, _ = _repetition_counts(
        trimmed.dictionary_encode().indices.to_numpy()[is_nonblank],
        text_indices,
        num_texts,
    )
    stats |= {
        "words_per_line": stats["words"] / line_counts,
        "distinct_line_share": distinct_counts / line_counts,
    }
    return to_struct_array(**{name: stats[name].astype(float) for name in STATISTICS})
