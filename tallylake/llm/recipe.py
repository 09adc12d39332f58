"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.llm.mixing import Level
from tallylake.llm.sharding import assign_shards

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

# Curated sources by domain; every other source is web text.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {"web": 55, "news": 25, "books": 20}
LANGUAGE_WEIGHTS = {"en": 52, "de": 16, "fr": 16, "es": 16}
OTHER_LANGUAGE_WEIGHT = 8


def mixture_levels() -> list[Level]:
    """Return the domain, language and source levels. Sources are weighted equally so large ones do not dominate."""
    domains = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return [
        Level(F.coalesce(*domains, F.lit("web")), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]


def record_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES


def training_shards(documents: DataFrame) -> DataFrame:
    """Assign size-balanced shards, keyed by text hash to co-locate duplicates and spread sources and languages evenly."""
    return assign_shards(documents, F.xxhash64("text"), record_bytes(), NUM_SHARDS)
