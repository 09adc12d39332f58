"""Count how often the n-grams ending at each token of a corpus occur in the training texts, without pruning.

One row per token would shuffle many times the corpus size. Instead, texts are tokenised once into blocks of a
few megabytes. For each n-gram order, a block sends its distinct n-grams and their local counts to the tasks that
own their hash ranges. Those tasks aggregate the counts and respond in request order, so responses need no keys.
An n-gram is identified by a 64-bit hash and is shuffled once per block, regardless of its frequency.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallylake.functions.columns import total
from tallylake.llm.text import SLICE_BYTES, splitmix64, slice_by_bytes, split_words
from tallylake.session import materialize, materialize_with_metrics

# Words never contain whitespace, so these markers are distinct from any real word.
_START, _END = (
    np.uint64(xxhash.xxh64_intdigest(marker)) for marker in (b" start", b" end")
)
_TOKENS_PER_RANGE = 1_000_000
_RANGES_PER_TASK = 4
_TOKENS_PER_RESULT_BLOCK = 100_000

# These only affect when resources are freed, never results: one order's shuffle files are deleted before the
# next order writes its own, and a task holds only a few of the large rows at a time.
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class TokenCounts:
    blocks: DataFrame
    """Columns: ``is_deleted``, document ``keys``, packed ``lengths``, and packed per-token ``counts`` for each order.

    Every document appears in one non-deleted block, with counts over all training texts. Deleted texts
    also appear in separate blocks, with counts over the remaining training texts only.
    """
    training_tokens: int
    deleted_tokens: int
    vocabulary: int


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes of equal significance into planes for better compression."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes).data, 1)


def unpacked(cell: pa.BinaryScalar) -> np.ndarray:
    data = memoryview(cell.as_buffer())
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (
        row
        for batch in _iter_releasing_memory(batches)
        for row in batch.to_struct_array()
    )


def _iter_releasing_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches, releasing unused Arrow pool memory after each one because NumPy cannot reuse it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def count_ngrams(texts: DataFrame, order: int, block_bytes: int) -> TokenCounts:
    """Count n-grams up to ``order`` in a DataFrame with ``key``, ``text``, ``is_training`` and ``is_deleted`` columns.

    Each text is tokenised into its words plus an end marker. Leading n-grams are padded with start markers.
    """
    keys_ddl = f"keys array<{texts.schema['key'].dataType.simpleString()}>"
    schema = f"is_deleted boolean, {keys_ddl}, lengths binary, is_training binary, words binary, tokens binary"
    tokenised_df = texts.mapInArrow(
        partial(_encode_blocks, block_bytes=block_bytes),
        f"{schema}, size long, training_size long",
    )
    with frugally(texts.sparkSession):
        blocks_df, total_tokens, training_tokens, deleted_tokens = (
            materialize_with_metrics(
                tokenised_df.withColumn("block", F.monotonically_increasing_id()),
                total("size"),
                total(F.when(~F.col("is_deleted"), F.col("training_size"))),
                total(F.when(F.col("is_deleted"), F.col("training_size"))),
            )
        )
        # The highest order has the largest shuffle, so run it first, while the least data is materialised.
        for length in range(order, 0, -1):
            counts_df, num_distinct = materialize_with_metrics(
                _lookup_corpus_counts(blocks_df, length, total_tokens),
                total("distinct"),
            )
            counts_df = counts_df.select(
                "block", F.col("counts").alias(f"answers_{length}")
            )
            joined_df = (blocks_df if length == order else joined_df).join(
                counts_df, "block"
            )
        token_counts_df = joined_df.mapInArrow(
            partial(_expand_to_token_counts, order=order),
            f"is_deleted boolean, {keys_ddl}, lengths binary, counts array<binary>",
        )
        return TokenCounts(
            materialize(token_counts_df, ["is_deleted"]),
            training_tokens,
            deleted_tokens,
            num_distinct,
        )


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce memory and disk usage."""
    with _settings_lock:
        original_settings = {
            name: spark.conf.get(name) for name in _LOW_FOOTPRINT_SETTINGS
        }
        try:
            for name, value in _LOW_FOOTPRINT_SETTINGS.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_releasing_memory(batches):
        for row_slice in slice_by_bytes(batch["text"], block_bytes):
            yield _encode_block(batch[row_slice], is_deleted=False)
            if len(
                deleted_rows := batch[row_slice].filter(batch["is_deleted"][row_slice])
            ):
                yield _encode_block(deleted_rows, is_deleted=True)


def _encode_block(texts: pa.RecordBatch, is_deleted: bool) -> pa.RecordBatch:
    """Dictionary-encode texts as one row: ``words`` holds distinct word hashes, end marker first, indexed by ``tokens``."""
    chunks = []
    lengths = np.ones(len(texts), np.int64)
    for row_slice in slice_by_bytes(texts["text"], SLICE_BYTES):
        words, row_indices = split_words(texts["text"][row_slice])
        chunks.append(words.dictionary_encode())
        lengths[row_slice] += np.bincount(
            row_indices, minlength=row_slice.stop - row_slice.start
        )
    words = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    tokens = np.insert(words.indices.to_numpy() + 1, np.cumsum(lengths - 1), 0)
    is_training = texts["is_training"].to_numpy(zero_copy_only=False)
    arrays = {
        "lengths": lengths,
        "is_training": is_training,
        "words": np.append(_END, hashes),
        "tokens": tokens,
    }
    return pa.record_batch(
        {"is_deleted": [is_deleted], "keys": _to_single_list_array(texts["key"])}
        | {name: [pack_integers(values)] for name, values in arrays.items()}
        | {"size": [len(tokens)], "training_size": [lengths[is_training].sum()]}
    )


def _ngram_hashes(block: pa.StructScalar, order: int) -> Iterator[np.ndarray]:
    """For each length up to ``order``, yield the hashes of the n-grams ending at each token."""
    lengths = unpacked(block["lengths"])
    ngrams = word_hashes = unpacked(block["words"]).view(np.uint64)[
        unpacked(block["tokens"])
    ]
    yield ngrams
    for _ in range(1, order):
        ngrams = np.roll(ngrams, 1)
        ngrams[np.cumsum(lengths) - lengths] = _START
        ngrams = splitmix64(ngrams) + word_hashes
        yield ngrams


def _lookup_corpus_counts(
    blocks_df: DataFrame, length: int, total_tokens: int
) -> DataFrame:
    """Return the packed corpus ``counts`` of each block's distinct n-grams of the given length, ordered by hash.

    A task makes two passes over a hash range's requests, first to aggregate and then to respond, so it keeps only
    that range's distinct n-grams in memory. ``distinct`` sums to the number of distinct n-grams in the training texts.
    """
    min_tasks = int(blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min_tasks, -(-total_tokens // (_TOKENS_PER_RANGE * _RANGES_PER_TASK))
    )
    num_ranges = num_tasks * (total_tokens // (num_tasks * _TOKENS_PER_RANGE) + 1)
    requests_df = blocks_df.drop("keys").mapInArrow(
        partial(_build_count_requests, length=length, ranges=num_ranges),
        "range long, block long, is_deleted boolean, grams array<long>, counts array<int>",
    )
    return (
        requests_df.repartitionById(num_tasks, (F.col("range") % num_tasks).cast("int"))
        .withColumn(
            "reading", F.explode(F.array(2 * F.col("range"), 2 * F.col("range") + 1))
        )
        .sortWithinPartitions("reading")
        .mapInArrow(
            _serve_count_requests,
            "block long, range long, counts array<long>, distinct long",
        )
        .groupBy("block")
        .applyInArrow(
            _merge_count_responses, "block long, counts binary, distinct long"
        )
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], length: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        ngrams = next(islice(_ngram_hashes(block, length), length - 1, None))
        is_held_out = np.repeat(
            unpacked(block["is_training"]) == 0, unpacked(block["lengths"])
        )
        distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
        held_out_ngrams, held_out_counts = np.unique(
            ngrams[is_held_out], return_counts=True
        )
        counts[np.searchsorted(distinct_ngrams, held_out_ngrams)] -= held_out_counts
        range_starts = np.searchsorted(
            distinct_ngrams,
            np.arange(ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges),
        )
        nonempty_ranges = np.flatnonzero(
            np.diff(range_starts, append=len(distinct_ngrams))
        )
        offsets = np.append(range_starts[nonempty_ranges], len(distinct_ngrams)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "range": nonempty_ranges,
                "block": pa.repeat(block["block"], len(nonempty_ranges)),
                "is_deleted": pa.repeat(block["is_deleted"], len(nonempty_ranges)),
                "grams": pa.ListArray.from_arrays(
                    offsets, distinct_ngrams.view(np.int64)
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )


class _RangeCounter:
    """N-gram counts for one hash range, tracked separately for all training texts and for the deleted ones."""

    def __init__(self):
        self._grams = np.zeros(0, np.int64)
        self._counts = np.zeros((2, 0), np.int64)
        self._is_reported = False

    @staticmethod
    def _entries(requests: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = requests["grams"].value_lengths().to_numpy()
        is_deleted = np.repeat(
            requests["is_deleted"].to_numpy(zero_copy_only=False), sizes
        )
        return requests["grams"].flatten().to_numpy(), is_deleted, sizes

    def add(self, requests: pa.RecordBatch) -> None:
        ngrams, is_deleted, _ = self._entries(requests)
        counts = requests["counts"].flatten().to_numpy() * np.stack(
            [~is_deleted, is_deleted]
        )
        ngrams = np.append(self._grams, ngrams)
        counts = np.hstack([self._counts, counts])
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        group_starts = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
        self._grams, self._counts = ngrams[group_starts], np.add.reduceat(
            counts.take(sort_indices, axis=1), group_starts, axis=1
        )

    def answer(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, is_deleted, sizes = self._entries(requests)
        total_counts, deleted_counts = self._counts.take(
            np.searchsorted(self._grams, ngrams), axis=1
        )
        counts = pa.ListArray.from_arrays(
            np.append(0, sizes).cumsum(dtype=np.int32),
            total_counts - deleted_counts * is_deleted,
        )
        num_distinct = np.zeros(len(requests), np.int64)
        num_distinct[0], self._is_reported = (
            0 if self._is_reported else np.count_nonzero(self._counts[0])
        ), True
        return pa.record_batch(
            {
                "block": requests["block"],
                "range": requests["range"],
                "counts": counts,
                "distinct": num_distinct,
            }
        )


def _serve_count_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each hash range's counts on the first pass and yield responses on the second.

    Rows must be sorted by ``reading``, which is ``2 * range`` for the first pass and ``2 * range + 1`` for the second.
    """
    current_range_id, counter = None, None
    for batch in batches:
        pass_keys = batch["reading"].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(pass_keys, prepend=-1, append=-1))
        ):
            range_id, is_second_pass = divmod(pass_keys[start], 2)
            if range_id != current_range_id:
                current_range_id = range_id
                counter = _RangeCounter()
            if is_second_pass:
                yield counter.answer(batch[start:end])
            else:
                counter.add(batch[start:end])


def _merge_count_responses(answers: pa.Table) -> pa.Table:
    counts = answers.sort_by("range")["counts"].combine_chunks().flatten().to_numpy()
    num_distinct = answers["distinct"].to_numpy().sum()
    return pa.table(
        {
            "block": answers["block"][:1],
            "counts": [pack_integers(counts)],
            "distinct": [num_distinct],
        }
    )


def _expand_to_token_counts(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Expand n-gram counts to per-token counts and split the blocks, which no longer need to be large after the shuffle."""
    for block in iter_rows(batches):
        lengths = unpacked(block["lengths"])
        offsets = np.append(0, np.cumsum(lengths))
        chunk_bounds = list(
            pairwise(
                np.flatnonzero(
                    np.diff(
                        offsets[:-1] // _TOKENS_PER_RESULT_BLOCK, prepend=-1, append=-1
                    )
                )
            )
        )
        counts_by_order = []
        for length, ngrams in enumerate(_ngram_hashes(block, order), 1):
            counts = _map_counts_to_tokens(unpacked(block[f"answers_{length}"]), ngrams)
            counts_by_order.append(
                [
                    pack_integers(counts[offsets[start] : offsets[end]])
                    for start, end in chunk_bounds
                ]
            )
        for (start, end), *counts in zip(chunk_bounds, *counts_by_order):
            yield pa.record_batch(
                {
                    "is_deleted": pa.repeat(block["is_deleted"], 1),
                    "keys": _to_single_list_array(block["keys"].values[start:end]),
                    "lengths": [pack_integers(lengths[start:end])],
                    "counts": _to_single_list_array(pa.array(counts)),
                }
            )


def _map_counts_to_tokens(answers: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    sort_indices = np.argsort(ngrams)
    counts = np.empty(len(ngrams), np.int64)
    counts[sort_indices] = answers[
        np.append(False, np.diff(ngrams[sort_indices]) != 0).cumsum(dtype=np.int32)
    ]
    return counts
