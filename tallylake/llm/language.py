"""Language identification by kernel ridge regression on a string kernel (Ionescu, Popescu and Cahill, 2016).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts
share, and is normalised so that a text's similarity to itself is 1. The Nystroem approximation expresses each
language's one-versus-rest regression in terms of a few landmark texts. Tasks then only accumulate a small
Gram matrix during fitting, and scoring is one matrix product per batch of texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import named
from tallylake.llm.examples import is_sample_candidate, sampling_order
from tallylake.llm.rows import with_struct_fields
from tallylake.llm.text import (
    SLICE_BYTES,
    Characters,
    apply_in_slices,
    folded,
    is_spelling,
    slice_by_bytes,
    to_struct_array,
)
from tallylake.operators.keyed import top_n_per_group
from tallylake.session import collect_at_most, materialize
from tallylake.sources.tables import create_local_df

UNDETERMINED = "und"

_MATMUL_BATCH_SIZE = 16
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` features.

    Case is ignored, and each run of non-letter characters is treated as a single space.
    """

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield binary n-gram presence matrices with one row per text, in input order."""
        characters = Characters(texts)
        codes = characters.mapped(
            lambda char: folded(char) if is_spelling(char) else _SPACE, np.uint32
        )
        is_letter = codes != _SPACE
        keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        codes = codes[keep_indices]
        starts = np.searchsorted(keep_indices, characters.starts)
        for batch_start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            offsets = starts[batch_start : batch_start + _MATMUL_BATCH_SIZE + 1]
            yield self._matrix(codes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def _matrix(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        matrix = np.zeros(len(lengths) << self.bits, np.float32)
        row_offsets = np.repeat(np.arange(len(lengths)) << self.bits, lengths)
        hashes = np.zeros_like(codes)
        padding_hash = np.zeros(1, np.uint32)
        for _ in range(self.longest):
            # Extend the n-gram ending at the previous position by one character. Texts are left-padded with spaces.
            hashes = np.roll(hashes, 1)
            hashes[offsets[:-1][lengths > 0]] = padding_hash
            hashes = self._extended(hashes, codes)
            padding_hash = self._extended(padding_hash, _SPACE)
            matrix[row_offsets + (hashes >> (32 - self.bits))] = 1
        return matrix.reshape(len(lengths), -1)

    @staticmethod
    def _extended(hashes: np.ndarray, codes: np.ndarray | int) -> np.ndarray:
        return ((hashes ^ (hashes >> 15)) + codes) * _HASH_MULTIPLIER

    def products(self, texts: pa.Array, projection: np.ndarray) -> np.ndarray:
        """Multiply each text's L2-normalised presence vector by ``projection[:, :-1]``. The last column must be all ones."""
        dot_products = np.vstack(
            [matrix @ projection for matrix in self.presence(texts)]
        ).astype(float)
        return dot_products[:, :-1] / np.sqrt(np.maximum(dot_products[:, -1:], 1))


@dataclass(frozen=True)
class LanguageModel:
    spectrum: NgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray
    """The landmarks' presence vectors multiplied by their coefficients, with shape (n-grams, languages).

    A single product with this matrix both evaluates the kernel to each landmark and applies its regression weight.
    """


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 16_000,
    num_landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: NgramHasher = NgramHasher(),
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Fit a model on up to ``max_examples`` full texts, sampled by hash with an equal quota per language.

    Rows with a null key, a null language or no letters are ignored, and duplicate rows count once.
    Each language needs a landmark, so having more than ``num_landmarks`` languages raises an error. Without
    usable training rows, the returned model has no languages.
    """
    labelled_texts = documents.select(
        named(key).alias("key"),
        named(language).cast("string").alias("language"),
        named(text).alias("text"),
    )
    examples = _stratified_sample(
        labelled_texts.dropna(subset=["key", "language"]), max_examples, num_landmarks
    )

    def pack_presence_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(row > 0).tobytes()
                for matrix in spectrum.presence(texts)
                for row in matrix
            ]
        )

    landmark_keys = examples.select("language", "key", "turn")
    landmark_keys = (
        top_n_per_group(landmark_keys, ["language"], ["turn"], num_landmarks)
        .orderBy("row_rank", "language")
        .limit(num_landmarks)
    )
    landmarks = examples.join(
        F.broadcast(landmark_keys), ["language", "key"], "left_semi"
    )
    landmarks = sorted(
        landmarks.select(
            "language", apply_in_slices(pack_presence_bits, "binary", F.col("text"))
        ).collect()
    )
    languages = tuple(sorted({name for name, _ in landmarks}))
    if not landmarks:
        return LanguageModel(spectrum, (), np.zeros((1 << spectrum.bits, 0)))

    landmark_bits = np.array(
        [np.frombuffer(bitmap, np.uint8) for _, bitmap in landmarks]
    )
    gram, moments = np.hsplit(
        _normal_equations(examples, landmark_bits, languages, spectrum),
        [len(landmarks)],
    )
    basis = _landmark_columns(landmark_bits)[:, :-1]
    # Whitening by the landmark kernel matrix gives the Nystroem features; duplicate landmarks drop out here.
    eigenvalues, eigenvectors = np.linalg.eigh((basis.T @ basis).astype(float))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    regularised_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularised_gram, whitening.T @ moments)
    return LanguageModel(spectrum, languages, basis @ coefficients.astype(np.float32))


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full text, and a ``score`` from 0 to 1.

    The score is that language's regression output, so it is low for mixed texts and unknown languages.
    Ties go to the first language by name. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0. Existing columns with the output names are overwritten.
    """
    projection = np.ones(
        (len(model.weights), len(model.languages) + 1), np.float32, order="F"
    )
    projection[:, :-1] = model.weights
    languages = pa.array(model.languages, pa.string())
    spectrum = model.spectrum

    def predict(texts: pa.Array) -> pa.Array:
        scores = spectrum.products(texts, projection)
        return to_struct_array(
            lang_pred=languages.take(scores.argmax(axis=1)),
            score=scores.max(axis=1).clip(0, 1),
        )

    result = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model.languages:
        prediction = apply_in_slices(
            predict, "lang_pred string, score double", named(text)
        )
        result = F.when(_has_letter(named(text)), prediction).otherwise(result)
    return with_struct_fields(documents, result)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _stratified_sample(
    labelled_texts: DataFrame, max_examples: int, max_languages: int
) -> DataFrame:
    """Sample rows per language, ranked by ``turn``. Sampling uses keys, so only the sampled texts are shuffled."""
    language_counts = collect_at_most(
        labelled_texts.groupBy("language").count(),
        max_languages,
        "languages, one per landmark",
    )
    quota = max(1, max_examples // max(1, len(language_counts)))
    language_counts = create_local_df(
        labelled_texts.sparkSession,
        (row.asDict() for row in language_counts),
        "language string, count long",
    )
    candidates = labelled_texts.join(F.broadcast(language_counts), "language").filter(
        is_sample_candidate("key", quota, F.col("count"))
    )
    candidate_keys = candidates.select("language", "key").distinct()
    sampled_keys = top_n_per_group(
        candidate_keys, ["language"], [sampling_order("key"), "key"], quota, "turn"
    )
    sample = labelled_texts.join(F.broadcast(sampled_keys), ["language", "key"]).filter(
        _has_letter(F.col("text"))
    )
    return materialize(
        sample.groupBy("language", "key", "turn").agg(F.max("text").alias("text"))
    )


def _landmark_columns(landmark_bits: np.ndarray) -> np.ndarray:
    """Return the landmarks' presence vectors as L2-normalised columns, followed by a column of ones."""
    columns = np.ones(
        (8 * landmark_bits.shape[1], len(landmark_bits) + 1), np.float32, order="F"
    )
    columns[:, :-1] = np.unpackbits(landmark_bits, axis=1).T
    columns[:, :-1] /= np.sqrt(np.maximum(columns[:, :-1].sum(axis=0), 1))
    return columns


def _normal_equations(
    examples: DataFrame,
    landmark_bits: np.ndarray,
    languages: tuple[str, ...],
    spectrum: NgramHasher,
) -> np.ndarray:
    """Compute ``K.T @ [K | Y]``, where K is the example-landmark kernel matrix and Y holds the one-hot language targets."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        projection = _landmark_columns(landmark_bits)
        sums = np.zeros((len(landmark_bits), len(landmark_bits) + len(languages)))
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
                kernel = spectrum.products(batch["text"][row_slice], projection)
                targets = batch["language"][row_slice].to_numpy(zero_copy_only=False)[
                    :, None
                ] == np.array(languages, object)
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.select("language", "text").mapInArrow(
        compute_partial_sums, "entry long, value double"
    )
    totals = (
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    return totals["value"].to_numpy().reshape(len(landmark_bits), -1)
