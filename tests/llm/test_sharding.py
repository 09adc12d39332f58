import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.llm.queries import shard_manifest
from tallylake.llm.sharding import assign_shards, write_shards
from tallylake.llm.tables import read_corpus
from tests.helpers import collect_tuples
from tests.llm.corpus import collect_by_id, documents, edge_case_documents


def assert_balanced_range_shards(rows: list[tuple], num_shards: int) -> None:
    """Assert consecutive slots, ordered keys and balanced shard sizes for sorted (shard, slot, size, *keys) rows."""
    row_counts = Counter(row[0] for row in rows)
    shard_sizes = Counter()
    for shard, _, size, *_ in rows:
        shard_sizes[shard] += size
    mean_size = shard_sizes.total() / num_shards
    assert [row[:2] for row in rows] == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(row_counts[shard])
    ]
    assert [row[3:] for row in rows] == sorted(row[3:] for row in rows)
    assert all(
        abs(shard_sizes[shard] - mean_size)
        <= 0.02 * mean_size + max(row[2] for row in rows)
        for shard in range(num_shards)
    )


def test_splits_skewed_key_and_limits_partition_size(spark, capsys):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.md5(F.col("id").cast("string"))
    )
    size = F.when(key < "2", 400).otherwise(1 + F.col("id") % 50)
    records_df = spark.range(0, 30_000, 1, 6).withColumns({"key": key, "size": size})
    sharded_df = assign_shards(
        records_df, F.col("key"), F.col("size"), 7, "id", part_bytes=100_000
    )
    assert_balanced_range_shards(
        collect_tuples(sharded_df, "shard", "slot", "size", "key", "id"), 7
    )
    assert (
        sharded_df.groupBy(F.spark_partition_id())
        .sum("size")
        .agg(F.max("sum(size)"))
        .first()[0]
        <= 100_000
    )
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("single_rows, divided", [(4000, 0), (0, 2)])
def test_splits_key_groups_only_when_needed_for_balance(spark, single_rows, divided):
    """Assign seven equal-sized key groups to five shards. Without extra rows, no shard can fit two whole groups."""
    group_id = F.when(F.col("id") < 4200, F.col("id") % 7).otherwise(F.col("id"))
    records_df = spark.range(4200 + single_rows).withColumns(
        {"key": F.xxhash64(group_id), "size": F.lit(10)}
    )
    sharded_df = assign_shards(records_df, F.col("key"), F.col("size"), 5, "id")
    assert_balanced_range_shards(collect_tuples(sharded_df, "shard", "slot", "size"), 5)
    shards_per_key = Counter(
        key for key, _ in set(collect_tuples(sharded_df, "key", "shard"))
    )
    assert sum(num_shards > 1 for num_shards in shards_per_key.values()) == divided


def test_written_shards_contain_each_document_exactly_once(spark, data_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in collect_by_id(
            read_corpus(spark, data_dir, "documents"), "text"
        ).items()
    }
    manifest_df = shard_manifest(spark, data_dir)
    assert (
        dict(manifest_df.dtypes).items()
        >= {"size": "bigint", "shard": "int", "slot": "bigint"}.items()
    )
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_tuples(
            manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert_balanced_range_shards(
        collect_tuples(manifest_df, "shard", "slot", "size"), 40
    )


def test_edge_case_rows_are_preserved_and_fill_first_shards(spark, tmp_path):
    edge_case_df = edge_case_documents(spark)
    written_df = write_shards(
        assign_shards(edge_case_df, F.col("doc_id"), F.length("text"), 40),
        str(tmp_path / "shards"),
    )
    assert collect_tuples(written_df, "doc_id", "text", "part") == collect_tuples(
        edge_case_df, "doc_id", "text", "part"
    )
    doc_ids_by_shard = [[None, 0, 1, 2, 3], [4], [5, 5, 6], [7], [8]]
    expected = [
        (shard, slot, doc_id)
        for shard, doc_ids in enumerate(doc_ids_by_shard)
        for slot, doc_id in enumerate(doc_ids)
    ]
    assert collect_tuples(written_df, "shard", "slot", "doc_id") == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), F.col("text"), F.length("text"), 4)
    assert write_shards(sharded_df, str(tmp_path / "shards")).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), F.col("text"), F.lit(1), 0)
