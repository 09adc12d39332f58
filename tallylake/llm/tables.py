"""Corpus tables, stored in a single directory as ``<name>.parquet``.

documents    doc_id, text, lang, source, n_chars
labels       doc_id, quality, toxic; binary (0 or 1) labels for a subset of the documents
benchmark    item_id, text
pages        page_id, url, html
embeddings   vec_id, embedding
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallylake.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, num_folds: int, key_col: str = "doc_id") -> Column:
    """Return whether a row belongs to ``fold``. Uses CRC-32 so the split is reproducible in other tools."""
    return F.crc32(F.col(key_col).cast("string").cast("binary")) % num_folds == fold
