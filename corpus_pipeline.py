"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR [--resume]``. The mix is published as
``OUT_DIR/training_mix``. Each stage consumes the full output of the previous one. Null texts are
treated as empty, duplicate rows are removed by the first dedup stage, and extra columns pass
through every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from karmalens.llm.corpus import CorpusReader
from karmalens.llm.decontamination import drop_contaminated, expand_with_passages
from karmalens.llm.exact_dedup import drop_exact_duplicates
from karmalens.llm.frames import WRITE_SETTINGS, stored
from karmalens.llm.mixing import assign_cyclic_weights, mix_sources
from karmalens.llm.near_dedup import drop_near_duplicates
from karmalens.llm.quality import filter_by_quality, score_quality, select_trusted_ids
from karmalens.llm.queries import SOURCE_WEIGHTS
from karmalens.operators.unions import union_by_name
from karmalens.plans.stages import StageStore, files_fingerprints, fingerprint
from karmalens.session import get_session, overridden


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or score poorly against the trusted documents."""
    return filter_by_quality(
        docs,
        score_quality(docs, select_trusted_ids(CorpusReader(spark, sf_dir).labels())),
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one."""
    return drop_contaminated(
        docs, expand_with_passages(CorpusReader(spark, sf_dir).benchmark())
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight and add an ``epoch`` column."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, materializing each result as Parquet."""
    docs = CorpusReader(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def publish(
    spark: SparkSession, data_dir: str, out_dir: str, resume: bool = False
) -> list[str]:
    """Write ``after_<stage>`` for each filter stage, ``training_mix`` and ``stage_counts``.

    ``stage_counts`` holds row counts per stage and source. With ``resume``, a completed stage is
    skipped unless one of its own or upstream input tables has changed, so a new benchmark reruns
    only the last two stages. Returns the names of the stages that ran.
    """
    corpus = CorpusReader(spark, data_dir)
    store = StageStore(spark, out_dir)
    paths = map(corpus.path, ("documents", "labels", "benchmark"))
    input_fingerprint, labels_fingerprint, benchmark_fingerprint = files_fingerprints(
        spark, *paths
    )
    side_input_fingerprints = {
        "quality": labels_fingerprint,
        "decontamination": benchmark_fingerprint,
    }
    docs, executed_stages = corpus.documents(), []
    counts = [_count_rows_per_source(docs, "input")]
    for name, stage in STAGES:
        table = "training_mix" if stage is mix_to_weights else f"after_{name}"
        input_fingerprint = fingerprint(
            input_fingerprint, name, side_input_fingerprints.get(name)
        )
        if not (resume and store.is_current(table, input_fingerprint)):
            with overridden(spark, WRITE_SETTINGS):
                written = store.write(table, stage(spark, docs, data_dir))
            store.complete(table, written.schema, input_fingerprint)
            executed_stages.append(name)
        docs = store.read(table)
        counts.append(_count_rows_per_source(docs, name))
    store.write("stage_counts", union_by_name(*counts))
    return executed_stages


def _count_rows_per_source(docs: DataFrame, stage: str) -> DataFrame:
    return docs.groupBy(lit(stage).alias("stage"), "source").agg(
        count("*").alias("rows")
    )


def main() -> None:
    """Publish the training mix for the corpus directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument(
        "out_dir", help="folder to publish the stages and training_mix in"
    )
    parser.add_argument(
        "--resume", action="store_true", help="keep stages with unchanged inputs"
    )
    args = parser.parse_args()
    executed_stages = publish(get_session("corpus pipeline"), **vars(args))
    print("stages run:", ", ".join(executed_stages) or "none")


if __name__ == "__main__":
    main()
