"""Extract the main text of web pages using a wrapper inferred for each host from all of its pages.

Each page is reduced to its shape (its markup structure). Identical shapes are deduplicated by a regular
aggregation, so even a host with a third of all pages shuffles few rows. A host's distinct shapes are merged in
bounded-size groups, level by level, until one wrapper remains. Each page is then aligned with its host's
wrapper, which distinguishes variable slots from template boilerplate.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import named
from tallylake.llm.articles import extract_article_blocks, measure_slots
from tallylake.llm.markup import tokens
from tallylake.llm.rows import carried
from tallylake.llm.text import to_struct_array
from tallylake.llm.wrappers import (
    Slot,
    Term,
    bind_slots,
    build_expression,
    deserialise_shape,
    generalise,
    serialise_shape,
    drop_elements,
)
from tallylake.operators.keyed import skew_safe_join, union_all
from tallylake.session import materialize, materialize_with_metrics

_ALIGNMENT_BATCH_SIZE = 64
# Broadcast the wrappers if their total size is within this limit; otherwise use a shuffle join.
_MAX_BROADCAST_BYTES = 32 << 20
_SLOT_BYTES = 48
_WRAPPER_CACHE_SIZE = 256

_SLOTS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in Slot._fields)}>>"
_SLOTS_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Slot._fields]))


def extract_host(url: Column) -> Column:
    """Return the lower-cased host of a URL, or null if it has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
        ),
        F.lit(""),
    )


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Infer one wrapper per ``host``: its JSON ``shape``, an equivalent readable ``expression``, and its ``slots``.

    All shapes are merged regardless of size, most frequent first. An element whose class or id occurs on only one
    of the host's pages is not aligned and is classified from that page alone, so per-page ids do not grow a wrapper.
    Pages without a host or without text do not contribute, and duplicate rows are counted each time.
    """

    @F.arrow_udf(f"shape string, slots {_SLOTS_SCHEMA}")
    def extract_shapes(html_docs: pa.Array) -> pa.Array:
        shapes, slots = [], []
        for page in _parse_pages(html_docs):
            measure_slots(page)
            shapes.append(serialise_shape(page))
            slots.append([term.slot for term in page.slots()])
        return to_struct_array(
            shape=pa.array(shapes, pa.string()),
            slots=pa.array(slots, _SLOTS_ARROW_TYPE),
        )

    def merge_shapes(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        rows.sort(
            key=lambda row: (
                -max((slot["pages"] for slot in row["slots"]), default=0),
                row["shape"],
            )
        )
        wrapper, *others = (
            drop_elements(
                _parse_wrapper(row["shape"], row["slots"]), set(row.get("lone") or ())
            )
            for row in rows
        )
        for other in others:
            generalise(wrapper, other)
        slots = pa.array([[term.slot for term in wrapper.slots()]], _SLOTS_ARROW_TYPE)
        wrapper_columns = {
            "shape": [serialise_shape(wrapper)],
            "expression": [str(wrapper)],
            "slots": slots,
        }
        return pa.table(
            {name: group[name][:1] for name in ("host", "groups", "number")}
            | wrapper_columns
        )

    host_pages = pages.select(
        extract_host(named(url)).alias("host"), named(html).alias("html")
    ).dropna()
    shapes = materialize(
        _distinct_shapes(
            host_pages.select("host", extract_shapes("html").alias("page"))
        )
    )
    pending = materialize(_with_singleton_labels(shapes))
    completed = []
    has_pending = True
    while has_pending:
        group_counts = pending.groupBy("host").agg(
            F.ceil(F.count("*") / _ALIGNMENT_BATCH_SIZE).alias("groups")
        )
        with_counts = skew_safe_join(
            pending.drop("groups", "expression"), group_counts, ["host"], "inner"
        )
        grouped = with_counts.withColumn("number", F.pmod("number", "groups")).groupBy(
            "host", "number"
        )
        schema = f"host string, groups long, number long, shape string, expression string, slots {_SLOTS_SCHEMA}"
        merged, has_pending = materialize_with_metrics(
            grouped.applyInArrow(merge_shapes, schema), F.count_if(F.col("groups") > 1)
        )
        completed.append(merged.filter("groups = 1"))
        pending = merged.filter("groups > 1")
    return union_all(completed).select("host", "shape", "expression", "slots")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add the article ``text``, extracted from the full HTML, and its length ``n_chars`` to every row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. If ``wrappers`` is not provided, it is inferred from ``pages``.

    Null or empty HTML yields empty text. A page without a host or wrapper is processed on its own. Duplicate
    rows are preserved, empty input yields no rows, and existing columns with the output names are overwritten.
    """
    wrappers = (
        infer_wrappers(pages, url=url, html=html) if wrappers is None else wrappers
    ).drop("expression")
    wrapper_bytes = wrappers.agg(
        F.sum(F.octet_length(F.concat("host", "shape")) + _SLOT_BYTES * F.size("slots"))
    ).first()[0]
    host_pages = pages.select(
        carried(pages, ("text", "n_chars")), extract_host(named(url)).alias("host")
    )
    with_wrappers = skew_safe_join(
        host_pages,
        (
            F.broadcast(wrappers)
            if (wrapper_bytes or 0) <= _MAX_BROADCAST_BYTES
            else wrappers
        ),
        ["host"],
    )

    @F.arrow_udf("string")
    def extract_text(
        html_docs: pa.Array, hosts: pa.Array, shapes: pa.Array, slots: pa.Array
    ) -> pa.Array:
        wrapper_cache: dict[str, Term] = {}

        def iter_texts() -> Iterator[bytes]:
            for page, host, shape, wrapper_slots in zip(
                _parse_pages(html_docs), hosts.to_pylist(), shapes, slots
            ):
                page_slots = measure_slots(page)
                if shape.is_valid:
                    if host not in wrapper_cache:
                        if len(wrapper_cache) >= _WRAPPER_CACHE_SIZE:
                            wrapper_cache.clear()
                        wrapper_cache[host] = _parse_wrapper(
                            shape.as_py(), wrapper_slots.as_py()
                        )
                    bind_slots(page, wrapper_cache[host])
                yield "\n\n".join(extract_article_blocks(page_slots)).encode()

        return pa.array(iter_texts(), pa.string())

    text = extract_text(F.col("row")[html], "host", "shape", "slots")
    return with_wrappers.select("row.*", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _parse_pages(html_docs: pa.Array) -> Iterator[Term]:
    return (
        build_expression(tokens(html.as_py().decode(errors="replace")))
        for html in html_docs.fill_null("").cast("binary")
    )


def _parse_wrapper(shape: str, slots: list[dict]) -> Term:
    return deserialise_shape(shape, (Slot(**slot) for slot in slots))


def _with_singleton_labels(shapes: DataFrame) -> DataFrame:
    """Add ``lone``: the shape's labels with a class or id that occur on only one of the host's pages, or null if none."""
    class_or_id_labels = F.array_distinct(
        F.regexp_extract_all("shape", F.lit(r'"(\w+\.[^"]+)"'))
    )
    labels = shapes.select(
        "host",
        "number",
        F.array_max("slots.pages").alias("pages"),
        F.explode(class_or_id_labels),
    )
    label_counts = labels.groupBy("host", "col").agg(
        F.sum("pages").alias("pages"), F.min("number").alias("number")
    )
    singleton_labels = (
        label_counts.filter("pages = 1")
        .groupBy("host", "number")
        .agg(F.collect_list("col").alias("lone"))
    )
    return skew_safe_join(shapes, singleton_labels, ["host", "number"])


def _distinct_shapes(pages: DataFrame) -> DataFrame:
    """Return one row per host and shape, with the shape's hash as ``number`` and slot statistics aggregated over pages."""
    slots = pages.select(
        "host",
        "page.shape",
        F.xxhash64("page.shape").alias("number"),
        F.posexplode("page.slots"),
    )
    field_aggs = zip(Slot._fields, (F.sum, F.sum, F.min, F.max))
    slot_stats = slots.groupBy("host", "number", "pos").agg(
        F.struct(
            *(agg_func(F.col("col")[name]).alias(name) for name, agg_func in field_aggs)
        ).alias("slot"),
        F.max(F.when(F.col("pos") == 0, F.col("shape"))).alias("shape"),
    )
    sorted_slots = F.sort_array(F.collect_list(F.struct("pos", "slot")))["slot"]
    return slot_stats.groupBy("host", "number").agg(
        F.max("shape").alias("shape"), sorted_slots.alias("slots")
    )
