"""Jobs that load raw dumps and exported stage directories into typed Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from karmalens.functions.layouts import LineLayout
from karmalens.operators import dumps
from karmalens.operators.badges import deduplicate_catalog
from karmalens.plans.result import JobResult, log_report
from karmalens.plans.screening import TextInputs
from karmalens.session import run_concurrently
from karmalens.sources.outputs import publish_parquet, publish_table

# Posts without an owner are still valid here, so only lines that contain no record are rejected.
LOADED_DUMPS = {
    "users": dumps.USERS,
    "posts": dumps.POSTS.lenient(),
    "badges": dumps.BADGES,
}


def ingest_dump(
    spark: SparkSession, dump_name: str, dump_dir: str, output_dir: str
) -> JobResult:
    """Load the ``users``, ``posts`` or ``badges`` dump into a table of the same name."""
    with TextInputs(spark, output_dir) as inputs:
        records = inputs.dump(dump_dir, LOADED_DUMPS[dump_name])
        path = publish_parquet(records, output_dir, dump_name)
    return JobResult(spark, path, records.schema, inputs.rejects)


def ingest_catalog(
    spark: SparkSession, catalog_path: str, output_dir: str
) -> JobResult:
    """Deduplicate a catalog into ``badge_catalog``, writing dropped rows to ``overridden_entries``."""
    with TextInputs(spark, output_dir) as inputs:
        entries = inputs.dump(catalog_path, dumps.CATALOG)
        catalog = deduplicate_catalog(entries)
        overridden_entries = entries.exceptAll(catalog)
        path, overridden_count = run_concurrently(
            spark,
            lambda: publish_parquet(catalog, output_dir, "badge_catalog"),
            lambda: publish_table(
                overridden_entries, output_dir, "overridden_entries"
            ).count(),
        )
    report = log_report(
        [f"{overridden_count} catalog entries are overridden by later ones"]
    )
    return JobResult(spark, path, catalog.schema, inputs.rejects, report)


def import_stage(
    spark: SparkSession, layout: LineLayout, stage_dir: str, output_dir: str
) -> JobResult:
    """Load one exported stage directory into a table named after its layout."""
    with TextInputs(spark, output_dir) as inputs:
        df = inputs.stage(stage_dir, layout)
        path = publish_parquet(df, output_dir, layout.name)
    return JobResult(spark, path, df.schema, inputs.rejects)


def import_stages(
    spark: SparkSession, stage_dirs: Mapping[LineLayout, str], output_dir: str
) -> JobResult:
    """Load multiple stage directories into one ``stages`` table, with null for missing columns."""
    with TextInputs(spark, output_dir) as inputs:
        df = inputs.stages(stage_dirs)
        path = publish_parquet(df, output_dir, "stages")
    return JobResult(spark, path, df.schema, inputs.rejects)
