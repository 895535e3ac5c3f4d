"""Test the corpus pipeline on injected bad records, and each stage on edge-case tables."""

import shutil

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from karmalens.llm.frames import stored
from tests.llm.support import DOCUMENTS_SCHEMA, documents, generate_words, generate_text
from tests.support import collect_row_counts, write_parquet

CONFLICTING_COLUMN_NAMES = (
    "key row rank place salt which leaks draw threshold epochs kept digest a.b".split()
)
BENCHMARK_TEXT = generate_text(900, 36)
CLEAN_DOCUMENTS = [(n, generate_text(n, 180), "en", f"site{n % 4}") for n in range(120)]
# Synthetic bad records: low-quality text, an exact duplicate, a near duplicate and a benchmark leak.
DIRTY_DOCUMENTS = [
    (200, " | ".join(generate_words(1, 100)), "en", "site0"),
    (-1, CLEAN_DOCUMENTS[5][1], "en", "site0"),
    (202, CLEAN_DOCUMENTS[6][1] + " The end.", "en", "site0"),
    (203, f"{generate_text(203, 90)} {BENCHMARK_TEXT}", "en", "site0"),
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    write_parquet(
        data_dir / "documents.parquet",
        CLEAN_DOCUMENTS + DIRTY_DOCUMENTS,
        DOCUMENTS_SCHEMA,
    )
    labels = [(doc_id, 1, 0) for doc_id in range(100)]
    write_parquet(
        data_dir / "labels.parquet", labels, "doc_id bigint, quality int, toxic int"
    )
    write_parquet(
        data_dir / "benchmark.parquet",
        [(0, BENCHMARK_TEXT)],
        "item_id bigint, text string",
    )
    return str(data_dir)


def test_each_stage_removes_only_its_dirty_document(spark, corpus_dir):
    docs = documents(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)
    for n_done, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = stored(stage(spark, docs, corpus_dir), name)
        assert sorted(collect_row_counts(docs).elements()) == sorted(
            CLEAN_DOCUMENTS + DIRTY_DOCUMENTS[n_done:]
        )


def test_full_run_produces_weighted_mix_of_clean_documents(spark, corpus_dir):
    mix = corpus_pipeline.run(spark, corpus_dir)
    assert set(collect_row_counts(mix.drop("epoch"))) <= set(CLEAN_DOCUMENTS)
    counts = dict(mix.groupBy("source").count().collect())
    assert counts == {"site0": 17, "site1": 34, "site2": 51, "site3": 17}


def test_resume_reruns_only_stages_with_changed_inputs(spark, corpus_dir, tmp_path):
    data_dir = shutil.copytree(corpus_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def resume_pipeline():
        return corpus_pipeline.publish(
            spark, str(data_dir), str(output_dir), resume=True
        )

    def read_stage_counts():
        counts = (
            spark.read.parquet(str(output_dir / "stage_counts"))
            .groupBy("stage")
            .sum("rows")
        )
        return [*map(dict(counts.collect()).get, ["input", *stage_names])]

    assert resume_pipeline() == stage_names
    assert resume_pipeline() == []
    assert read_stage_counts() == [124, 123, 122, 121, 120, 119]
    assert spark.read.parquet(str(output_dir / "training_mix")).count() == 119
    items = [(0, BENCHMARK_TEXT), (1, CLEAN_DOCUMENTS[9][1])]
    write_parquet(data_dir / "benchmark.parquet", items, "item_id bigint, text string")
    assert resume_pipeline() == ["decontamination", "mixing"]
    assert read_stage_counts()[:5] == [124, 123, 122, 121, 119]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, corpus_dir, name, stage
):
    edge_cases = [
        (None, None, None, None),
        (None, generate_text(7000, 90), None, None),
        (300, "", "en", "x"),
    ]
    docs = documents(
        spark,
        [*CLEAN_DOCUMENTS[:40], *edge_cases, *edge_cases, (3, generate_text(7001, 90))],
    )
    docs = docs.withColumns(
        {column: lit(column) for column in CONFLICTING_COLUMN_NAMES}
    )
    docs = docs.withColumn("tags", create_map(lit("lang"), "lang"))
    result = stage(spark, docs, corpus_dir).drop("epoch")
    assert result.columns == docs.columns
    assert (
        set()
        < set(collect_row_counts(result.drop("tags")))
        <= set(collect_row_counts(docs.drop("tags")))
    )
    assert stage(spark, docs.limit(0), corpus_dir).count() == 0
