import pytest

import corpus_pipeline
from tallylake.session import materialize
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    generate_text,
    create_df,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(30, "item", "bo")


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_df(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    languages = {doc_id: ("ar", "bo")[doc_id % 2] for doc_id in range(100, 160)}
    clean_rows = [
        (doc_id, generate_text(80, doc_id, lang), lang, f"src{doc_id % 3}", None)
        for doc_id, lang in languages.items()
    ]
    dirty_rows = [
        (200, clean_rows[0][1].upper(), "ar", "src1", None),
        (201, f"{generate_text(50, 201, 'bo')} {BENCHMARK_ITEM}", "bo", "src1", None),
        (202, generate_text(80, 202), None, "src1", None),
    ]
    docs_df = original_df = with_clashing_columns(
        create_df(
            spark, [*EDGE_CASE_ROWS, *clean_rows, *dirty_rows], SCHEMAS["documents"]
        )
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in set(collect_tuples(previous_df, "doc_id"))
            - set(collect_tuples(docs_df, "doc_id"))
        }
        assert docs_df.dtypes == original_df.dtypes or name == "sharding"
        if name == "language_id":
            assert collect_tuples(docs_df.filter("doc_id = 202"), "lang", "score") == [
                ("ar", "mine")
            ]
    assert dropped_ids["language_id"] == {0, 1, 2, 3, 7}
    assert dropped_ids["simhash_near_dedup"] == {6, 200}
    assert dropped_ids["benchmark_decontamination"] == {201}
    assert dropped_ids["source_mixing"] and not dropped_ids["sharding"]
    assert (
        docs_df.select("shard", "slot").distinct().count()
        == docs_df.select("doc_id").distinct().count()
        == docs_df.count()
    )


def test_empty_input_produces_no_shards(spark, folder):
    create_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).isEmpty()
