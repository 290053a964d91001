from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted

BENCHMARK_TEXT = random_text(500, 20)


def write_source(directory, docs_df) -> str:
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") < 100).cast("int").alias("quality")
    )
    benchmark_df = docs_df.sparkSession.createDataFrame(
        [(0, BENCHMARK_TEXT)], "item_id long, text string"
    )
    for name, df in {
        "documents": docs_df,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = [(i, random_text(i, 100)) for i in range(100)]
    low_quality = [(100, "too short"), (101, random_text(101, 100).replace(" ", " | "))]
    duplicates = [(102, random_text(7, 100)), (103, random_text(8, 95))]
    contaminated = [(104, f"{random_text(104, 80)} {BENCHMARK_TEXT}")]
    source = write_source(
        tmp_path, documents(spark, clean + low_quality + duplicates + contaminated)
    )

    sharded_df = corpus_pipeline.run(spark, source, str(tmp_path / "out"))

    def read_stage_output(stage: str) -> list[tuple]:
        return collect_sorted(
            spark.read.parquet(str(tmp_path / "out" / stage)), "doc_id text"
        )

    assert read_stage_output("quality_rules") == clean + duplicates + contaminated
    assert read_stage_output("near_duplicates") == clean + contaminated
    assert read_stage_output("decontamination") == clean
    assert Counter(Counter(read_stage_output("mixing")).values()) == pytest.approx(
        {1: 50, 2: 50}, abs=3
    )
    assert collect_sorted(sharded_df, "doc_id text") == read_stage_output("mixing")
    assert sharded_df.select("shard", "slot").distinct().count() == sharded_df.count()


def test_preserves_all_columns_for_edge_case_rows(spark, odd, tmp_path):
    sharded_df = corpus_pipeline.run(spark, write_source(tmp_path, odd))
    assert sorted(sharded_df.columns) == sorted(odd.columns)
    assert set(collect_sorted(sharded_df, "doc_id key")) == {
        (None, "key"),
        (1, "key"),
        (7, "key"),
    }


def test_empty_corpus_produces_empty_output(spark, nothing, tmp_path):
    sharded_df = corpus_pipeline.run(spark, write_source(tmp_path, nothing))
    assert (
        sharded_df.columns == [*nothing.columns, "shard", "slot"]
        and sharded_df.isEmpty()
    )
