"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are converted to templates, whose token windows are hash-joined. Matches at the same offset
form an alignment, which is valid if its slot bindings are consistent: each value in the item maps to one value
in the document, and distinct names stay distinct. It also needs some literal tokens, since any list of numbers
matches any other. Texts are never shuffled. A bounded-size Bloom filter prunes windows within each task, so
only those that may occur in the benchmark are emitted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tallylake.functions.columns import named
from tallylake.llm.rows import filter_by_keys
from tallylake.llm.templates import LITERAL, NAME, Templates, slot_lexicon
from tallylake.llm.text import (
    SLICE_BYTES,
    SpanHashes,
    apply_in_slices,
    to_list_array,
    splitmix64,
    slice_by_bytes,
    to_struct_array,
)
from tallylake.operators.keyed import skew_safe_join
from tallylake.session import materialize, materialize_with_metrics

# One 64-bit word per window, clamped to these limits (1 to 32 MB). More windows only raise the false positive rate.
_BLOOM_FILTER_WORDS = (1 << 17, 1 << 22)
_BLOOM_FILTER_SHIFTS = (46, 52, 58)

_ITEM_SCHEMA = (
    "template long, tokens long, "
    "windows array<struct<window: long, position: long, verbatim: long, variables: array<long>, literals: array<long>>>"
)


@dataclass(frozen=True)
class MatchConfig:
    window: int = 8
    """Tokens per window. A shorter item forms a single window."""
    least_tokens: int = 13
    """A contiguous match of this many tokens is a leak regardless of item length, as is a fully matched shorter item."""
    least_share: float = 0.3
    """Non-contiguous matches need as many windows as a passage of this fraction of the item, at least ``least_tokens`` long."""
    shortest_item: int = 5
    """Items with fewer tokens are ignored, since they often match by chance."""

    @property
    def run(self) -> int:
        """The number of windows in a passage of ``least_tokens`` tokens."""
        return max(self.least_tokens - self.window, 0) + 1


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key`` and whether its full text is ``contaminated`` by the ``benchmark`` (item_id, text).

    ``n_items`` counts the leaked items; items that share a template count once, under their smallest id. The
    remaining columns describe the item with the most matched windows: its ``item_id``, the ``share`` of its windows
    that matched, whether it was ``reparameterised``, and the ``start`` and ``end`` of the matches in code points.
    Ties are broken by the smallest id.

    Null and empty texts never match on either side, and an empty benchmark flags no rows. Rows with the
    same key, including null, are evaluated as one document. Other columns are ignored.
    """
    texts = documents.select(
        F.struct(named(key).alias("key")).alias("document"), named(text).alias("text")
    )
    best_match = F.min(
        F.struct(
            (-F.col("found")).alias("order"),
            "item_id",
            "share",
            "reparameterised",
            "start",
            "end",
        )
    )
    leaks = (
        _find_leaked_templates(texts, benchmark, config)
        .groupBy("document")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return skew_safe_join(texts.select("document"), leaks, ["document"]).select(
        F.col("document.key").alias(key),
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        *(
            f"best.{name}"
            for name in ("item_id", "share", "reparameterised", "start", "end")
        ),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, keeping all columns."""
    texts = documents.select(
        F.struct(named(key).alias("key")).alias("document"), named(text).alias("text")
    )
    contaminated_keys = (
        _find_leaked_templates(texts, benchmark, config)
        .select("document.key")
        .distinct()
    )
    return filter_by_keys(documents, key, contaminated_keys, "left_anti")


def _find_leaked_templates(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per document and leaked template."""
    item_windows, window_count, window_lengths = materialize_with_metrics(
        _item_windows(benchmark, config), F.count("*"), F.collect_set("length")
    )
    doc_windows = materialize(
        _document_windows(
            texts, _build_bloom_filter(item_windows, window_count), window_lengths
        )
    )
    templates = item_windows.groupBy("template", "windows", "needed").agg(
        F.min("item_id").alias("item_id")
    )
    template_windows = item_windows.select(
        "template", "position", "window", "variables", "literals", "length"
    ).distinct()

    signatures = _select_signature_windows(item_windows, config.run)
    candidate_pairs = skew_safe_join(
        doc_windows, signatures, ["window"], "inner"
    ).select("document", "template")
    candidate_windows = skew_safe_join(
        candidate_pairs.distinct(), template_windows, ["template"], "inner"
    )
    matches = skew_safe_join(
        candidate_windows, doc_windows, ["document", "window"], "inner"
    )
    verbatim_windows = item_windows.select(
        "template", "position", "verbatim", F.lit(True).alias("is_verbatim")
    ).distinct()
    matches = skew_safe_join(
        matches, verbatim_windows, ["template", "position", "verbatim"]
    )

    by_position = _filter_consistent_matches(matches, config.run).groupBy(
        "document", "template", "position"
    )
    span_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.bool_or("has_run").alias("has_run"),
    ]
    match_stats = (
        by_position.agg(
            F.bool_and(F.col("is_verbatim").isNull()).alias("is_changed"), *span_aggs
        )
        .groupBy("document", "template")
        .agg(
            F.count("*").alias("found"),
            F.bool_or("is_changed").alias("reparameterised"),
            *span_aggs,
        )
    )
    is_leak = F.col("has_run") | (F.col("found") >= F.col("needed"))
    leaks = skew_safe_join(match_stats, templates, ["template"], "inner").filter(
        is_leak
    )
    return leaks.withColumn("share", F.col("found") / F.col("windows"))


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return every item's windows in original and lower case, since names are not detected in lower-case text.

    A slot's variable id is the 1-based position of its value's first occurrence in the item, negated for names.
    """
    lexicon = slot_lexicon()

    def extract_windows(texts: pa.Array) -> pa.Array:
        templates = Templates(texts, lexicon)
        text_indices = templates.tokens.owners
        values = templates.tokens.hashes.view(np.int64) + templates.types
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        positions = np.arange(len(text_indices)) - offsets[text_indices]
        token_counts = np.diff(offsets)
        _, first_indices, inverse = np.unique(
            np.column_stack([text_indices, values]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        variables = (positions[first_indices][inverse] + 1) * np.where(
            templates.types == NAME, -1, templates.types != LITERAL
        )
        template_hashes = SpanHashes(
            np.append(
                templates.symbols + splitmix64(variables.view(np.uint64)), np.uint64(0)
            )
        )

        lengths = np.minimum(token_counts, config.window)[text_indices]
        starts = np.flatnonzero(
            (positions + lengths <= token_counts[text_indices])
            & (token_counts[text_indices] >= config.shortest_item)
        )
        starts, keys = templates.window_keys(starts, starts + lengths[starts])
        sort_order = np.argsort(starts, kind="stable")
        starts = starts[sort_order]
        keys = keys[sort_order]
        ends = starts + lengths[starts]
        windows = to_struct_array(
            window=keys,
            position=positions[starts],
            verbatim=templates.verbatim.between(starts, ends).view(np.int64),
            variables=templates.slots(variables, starts, ends, keys),
            literals=templates.literals(positions, starts, ends),
        )
        template_ids = template_hashes.between(offsets[:-1], offsets[1:]).view(np.int64)
        return to_struct_array(
            template=template_ids,
            tokens=token_counts,
            windows=to_list_array(windows, text_indices[starts], len(texts)),
        )

    case_variants = (
        apply_in_slices(extract_windows, _ITEM_SCHEMA, variant)
        for variant in (F.col("text"), F.lower("text"))
    )
    items = benchmark.select("item_id", *case_variants).toDF(
        "item_id", "written", "lowered"
    )
    num_tokens = F.col("written.tokens")
    window_length = F.least(num_tokens, F.lit(config.window))
    min_passage_length = F.least(
        num_tokens,
        F.greatest(
            F.lit(config.least_tokens),
            F.ceil(config.least_share * num_tokens),
            window_length,
        ),
    )
    return items.select(
        "item_id",
        "written.template",
        window_length.alias("length"),
        (num_tokens - window_length + 1).alias("windows"),
        (min_passage_length - window_length + 1).alias("needed"),
        F.inline(F.array_union("written.windows", "lowered.windows")),
    )


def _select_signature_windows(item_windows: DataFrame, run_length: int) -> DataFrame:
    """Select signature windows for each template, such that every leak contains at least one.

    These are the windows at all but the ``needed - 1`` most frequent positions, plus the rarest of any ``run_length``
    consecutive positions. Short phrases shared by many items and documents therefore produce no candidate pairs.
    Slot-only windows match any table of numbers and are also excluded; a template with one uses all its other keys.
    """
    is_slot_only = (F.size("variables") == F.col("length")).alias("is_bare")
    windows = item_windows.select(
        "template", "position", "window", "windows", "needed", is_slot_only
    ).distinct()
    with_counts = skew_safe_join(
        windows, windows.groupBy("window").count(), ["window"], "inner"
    )
    positions = with_counts.groupBy("template", "position", "windows", "needed").agg(
        F.max("count").alias("count"),
        F.bool_or("is_bare").alias("is_bare"),
        F.collect_set(F.when(~F.col("is_bare"), F.col("window"))).alias("spellings"),
    )
    by_template = Window.partitionBy("template")
    ranked = positions.withColumn(
        "rank", F.row_number().over(by_template.orderBy("count", "position"))
    )
    lookahead, lookback = (
        by_template.orderBy("position").rowsBetween(*bounds)
        for bounds in ((0, run_length - 1), (1 - run_length, 0))
    )
    rarest_of_run = F.when(
        F.col("position") + run_length <= F.col("windows"),
        F.min("rank").over(lookahead),
    )
    is_signature = (
        (F.col("rank") <= F.col("windows") - F.col("needed") + 1)
        | (F.col("rank") == F.max("rarest_of_run").over(lookback))
        | F.bool_or("is_bare").over(by_template)
    )
    signatures = (
        ranked.withColumn("rarest_of_run", rarest_of_run)
        .withColumn("is_telling", is_signature)
        .filter("is_telling")
    )
    return signatures.select(
        "template", F.explode("spellings").alias("window")
    ).distinct()


def _build_bloom_filter(item_windows: DataFrame, window_count: int) -> np.ndarray:
    """Build a blocked Bloom filter. A hash's low bits select a word, and three groups of high bits select bits to set."""
    words = np.zeros(
        int(np.clip(1 << window_count.bit_length(), *_BLOOM_FILTER_WORDS)), np.int64
    )
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    word_masks = (
        item_windows.groupBy(F.col("window").bitwiseAND(len(words) - 1))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return words


def _document_windows(
    texts: DataFrame, bloom_filter: np.ndarray, window_lengths: list[int]
) -> DataFrame:
    """Return the document windows that pass the Bloom filter, with their slot ``values``."""
    lexicon = slot_lexicon()

    def filter_windows(
        doc_keys: pa.Array, templates: Templates, length: int
    ) -> pa.RecordBatch:
        tokens = templates.tokens
        starts = np.arange(len(tokens.owners) - length + 1)
        starts, keys = templates.window_keys(starts, starts + length)
        for shift in _BLOOM_FILTER_SHIFTS:
            hits = np.flatnonzero(
                bloom_filter.take(keys & (len(bloom_filter) - 1))
                >> (keys >> shift & 63)
                & 1
            )
            starts, keys = starts[hits], keys[hits]
        in_same_text = tokens.owners[starts] == tokens.owners[starts + length - 1]
        starts = starts[in_same_text]
        keys = keys[in_same_text]
        text_indices = tokens.owners[starts]
        return pa.record_batch(
            {
                "document": doc_keys.take(text_indices),
                "window": keys,
                "offset": starts - np.searchsorted(tokens.owners, text_indices),
                "verbatim": templates.verbatim.between(starts, starts + length).view(
                    np.int64
                ),
                "values": templates.slots(
                    tokens.hashes.view(np.int64), starts, starts + length, keys
                ),
                **tokens.spans(starts, starts + length - 1),
            }
        )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
                templates = Templates(batch["text"][row_slice], lexicon)
                yield from filter(
                    len,
                    (
                        filter_windows(batch["document"][row_slice], templates, length)
                        for length in window_lengths
                    ),
                )

    document_field = f"document {texts.schema['document'].dataType.simpleString()}"
    schema = f"{document_field}, window long, offset long, verbatim long, values array<long>, start long, end long"
    return texts.mapInArrow(extract_windows, schema)


def _filter_consistent_matches(matches: DataFrame, run_length: int) -> DataFrame:
    """Keep the windows that match verbatim or whose alignment has consistent slot bindings.

    An alignment with fewer literal tokens in total than half a window is weak evidence and must match verbatim.
    ``has_run`` indicates whether the alignment has ``run_length`` consecutive valid windows.
    An alignment has at most one window per item position, which bounds the size of the collected arrays.
    """

    def count_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values))

    window = F.struct("position", "is_verbatim", "start", "end")
    alignments = matches.groupBy(
        "document", "template", "length", F.col("offset") - F.col("position")
    ).agg(
        F.collect_set(window).alias("matched"),
        F.array_distinct(
            F.flatten(F.collect_set(F.arrays_zip("variables", "values")))
        ).alias("fillings"),
        count_distinct(F.flatten(F.collect_set("literals"))).alias("literals"),
    )
    name_bindings = F.filter("fillings", lambda binding: binding["variables"] < 0)
    is_consistent = (
        count_distinct(F.col("fillings.variables")) == F.size("fillings")
    ) & (count_distinct(name_bindings["values"]) == F.size(name_bindings))
    is_valid_alignment = is_consistent & (2 * F.col("literals") >= F.col("length"))
    valid_windows = F.when(is_valid_alignment, F.col("matched")).otherwise(
        F.filter("matched", lambda match: match["is_verbatim"])
    )
    valid_matches = alignments.select(
        "document", "template", valid_windows.alias("counting")
    )
    positions = F.sort_array(F.array_distinct("counting.position"))
    spans = F.zip_with(
        positions,
        F.slice(positions, run_length, F.size(positions)),
        lambda first, last: last - first,
    )
    has_run = F.exists(spans, lambda span: span.eqNullSafe(run_length - 1))
    return valid_matches.withColumn("has_run", has_run).select(
        "document", "template", "has_run", F.inline("counting")
    )
