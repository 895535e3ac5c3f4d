"""Queries that export, import and audit stage tables in their text layouts."""

from pyspark.sql import DataFrame, SparkSession

from karmalens.functions import layouts
from karmalens.operators.stage_lines import audit_profiles, parse_valid_rows
from karmalens.operators.unions import union_by_name
from karmalens.plans import ingest
from karmalens.plans.export import export_site
from karmalens.sources.scratch import create_scratch_dir
from karmalens.sources.site import Site
from karmalens.sources.text import read_lines


def stage_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed tables in all seven text layouts and return the written lines."""
    paths = export_site(Site(spark, data_dir), create_scratch_dir(spark, "export"))
    return union_by_name(
        *(
            read_lines(spark.read, path).selectExpr(
                f"'{layout.name}' AS layout", "line_text"
            )
            for layout, path in paths.items()
        )
    )


def stage_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the exported count and join stages into typed rows."""
    stage_layouts = (
        layouts.TIER_COUNTS,
        layouts.POST_COUNTS,
        layouts.USER_BADGES,
        layouts.USER_BADGES_POSTS,
    )
    paths = Site(spark, data_dir).unpack_stages(
        *(layout.name for layout in stage_layouts)
    )
    output_dir = create_scratch_dir(spark, "import")
    return ingest.import_stages(
        spark, dict(zip(stage_layouts, paths)), output_dir
    ).output


def profile_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the exported profile stage into a typed table."""
    (profiles_dir,) = Site(spark, data_dir).unpack_stages(layouts.PROFILES.name)
    output_dir = create_scratch_dir(spark, "import")
    return ingest.import_stage(spark, layouts.PROFILES, profiles_dir, output_dir).output


def stage_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each user's exported profile lines are self-consistent and match the count lines."""
    site = Site(spark, data_dir)
    return audit_profiles(
        *(
            parse_valid_rows(site.stage_lines(layout.name), layout)
            for layout in (layouts.PROFILES, layouts.TIER_COUNTS, layouts.POST_COUNTS)
        )
    )
