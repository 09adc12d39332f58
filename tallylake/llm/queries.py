"""Queries that run each operator on a full table with production settings, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallylake.llm import recipe
from tallylake.llm.decontamination import find_leaks
from tallylake.llm.extraction import extract_main_text
from tallylake.llm.interpolation import score_texts
from tallylake.llm.language import fit_language_model, identify_language
from tallylake.llm.mixing import mix
from tallylake.llm.neighbours import nearest_neighbours
from tallylake.llm.quality import fit_quality_rules, score_quality
from tallylake.llm.sharding import write_shards
from tallylake.llm.simhash import near_duplicate_classes
from tallylake.llm.tables import in_fold, read_corpus
from tallylake.llm.toxicity import fit_toxicity_model, score_toxicity
from tallylake.session import new_scratch_path


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest cosine neighbours of each one whose id is divisible by 50."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0)
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and count its abusive clauses. A fifth of the labels is held out."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality; scores of at least 0.3 pass. A fifth of the labels is held out."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    rules = fit_quality_rules(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, rules).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the language labels of three quarters of the corpus."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    return identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture with the corpus's token count and the recipe's weights, using scarce text for up to two epochs."""
    mixture = mix(
        read_corpus(spark, data_dir, "documents"), recipe.mixture_levels(), max_epochs=2
    )
    domain = recipe.mixture_levels()[0].name
    return mixture.select(
        "doc_id", domain.alias("domain"), "lang", "source", "n_tokens", "epoch"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    held_out = in_fold(2, 7)
    scores = score_texts(read_corpus(spark, data_dir, "documents"), ~held_out).scores
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return find_leaks(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to size-balanced shards and return their manifest. The checksum of null text is 0."""
    shards = recipe.training_shards(read_corpus(spark, data_dir, "documents"))
    return write_shards(shards, new_scratch_path(spark, "shards")).select(
        "doc_id",
        recipe.record_bytes().alias("size"),
        F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster, linking at Hamming distance <= 2."""
    clusters = near_duplicate_classes(read_corpus(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
