"""Build training shards from raw documents: language ID, near-deduplication, decontamination, mixing, sharding.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All but the last
return the ``documents`` schema. Every stage processes texts of any length without truncation, returns empty output
for empty input, and passes extra columns through unchanged, unless they collide with the columns that sharding adds.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallylake.functions.columns import named
from tallylake.llm import recipe
from tallylake.llm.decontamination import decontaminate
from tallylake.llm.language import UNDETERMINED, fit_language_model, identify_language
from tallylake.llm.mixing import mix
from tallylake.llm.rows import carried
from tallylake.llm.simhash import drop_near_duplicates
from tallylake.llm.tables import read_corpus
from tallylake.session import materialize

MIN_LANGUAGE_SCORE = 0.25
MIXTURE_BUDGET_FRACTION = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labeled languages, and set ``lang`` to the predicted language.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` or id are excluded from
    training but still classified. Duplicate rows are classified like any other. Ties are broken by language name.
    """
    predictions_df = identify_language(
        docs.select(carried(docs, ()), "text"), fit_language_model(docs)
    )
    known_df = predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return known_df.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Duplicate rows collapse to one, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Rows with the same id, including null, are kept or dropped together.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the tokens using the recipe's mixture weights. Uses a single epoch, so nothing is upsampled.

    Null and empty texts are dropped. A null language or source is its own group; duplicates are sampled together.
    """
    packed_df = docs.select(
        carried(docs, ()), *map(named, ("doc_id", "text", "lang", "source"))
    )
    return mix(
        packed_df, recipe.mixture_levels(), budget_share=MIXTURE_BUDGET_FRACTION
    ).select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, overwriting any existing columns with those names.

    Null texts are weighted like empty ones. Identical texts are ordered by id, and duplicate rows get separate slots.
    """
    return recipe.training_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_class),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
