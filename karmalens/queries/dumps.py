"""Queries that scan, validate, ingest and audit the archived raw dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from karmalens.operators import activity, dump_audits, dumps, profiles
from karmalens.operators.unions import union_by_name
from karmalens.plans import ingest
from karmalens.plans.screening import write_quarantine
from karmalens.sources.scratch import materialize, create_scratch_dir
from karmalens.sources.site import Site


def dump_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record in the three dumps, plus one per line that has no records."""
    records_df = _scan_all_records(Site(spark, data_dir))
    return records_df.select("dump", "line_id", "record_no", "record", "is_row")


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's reject reason, if any, and quarantine rejects with their raw text."""
    pruned_df = dumps.nullify_unless_rejected(
        _validate_dumps(Site(spark, data_dir)), "file_name", "record"
    )
    validated_df = materialize(pruned_df, "validated")
    rejected_df = validated_df.filter("reject_reason IS NOT NULL")
    write_quarantine(rejected_df, create_scratch_dir(spark, "validation"), "dumps")
    return validated_df.select("dump", "line_id", "record_no", "reject_reason")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by dump and reason."""
    return dumps.count_rejects(_validate_dumps(Site(spark, data_dir)), "dump")


def users_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user dump's valid records from text files into a typed table."""
    return _run_ingest(Site(spark, data_dir), "users")


def posts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all post dump records into a typed table, including those with no owner."""
    return _run_ingest(Site(spark, data_dir), "posts")


def badges_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the badge dump's valid records from text files into a typed table."""
    return _run_ingest(Site(spark, data_dir), "badges")


def badge_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the catalog dump, deduplicated to one entry per badge name."""
    (catalog_dir,) = Site(spark, data_dir).unpack_dumps("catalog")
    return ingest.ingest_catalog(
        spark, catalog_dir, create_scratch_dir(spark, "ingest")
    ).output


def dump_attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dump file's attributes, including numeric value counts and maximum lengths."""
    return dump_audits.profile_attributes(_scan_all_records(Site(spark, data_dir)))


def dump_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each dump and report whether their records differ."""
    return dump_audits.find_duplicate_ids(_scan_all_records(Site(spark, data_dir)))


def dump_repeat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate records inflate each affected user's post or badge counts."""
    valid_dfs = _valid_records(
        Site(spark, data_dir), dumps.POSTS, dumps.BADGES, dumps.CATALOG
    )
    return activity.find_inflated_counts(*valid_dfs)


def dump_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user ids in valid records that the pipeline leaves unlabelled, with the reason."""
    site = Site(spark, data_dir)
    formats = (dump.required_only() for dump in (*dumps.SITE_DUMPS, dumps.CATALOG))
    return profiles.find_unprofiled_users(*_valid_records(site, *formats))


def _read_dump_lines(site: Site, dump: dumps.DumpFormat) -> DataFrame:
    return site.dump_lines(dump.name).withColumn("dump", lit(dump.name))


def _scan_all_records(site: Site) -> DataFrame:
    return dumps.scan_records(
        union_by_name(*(_read_dump_lines(site, dump) for dump in dumps.SITE_DUMPS))
    )


def _validate_dumps(site: Site) -> DataFrame:
    columns = ["dump", "file_name", "line_id", "record_no", "record", "reject_reason"]
    return union_by_name(
        *(
            dumps.parse_dump(_read_dump_lines(site, dump), dump.required_only()).select(
                *columns
            )
            for dump in dumps.SITE_DUMPS
        )
    )


def _valid_records(site: Site, *formats: dumps.DumpFormat) -> list[DataFrame]:
    return [
        dumps.parse_dump(site.dump_lines(dump.name), dump)
        .filter("reject_reason IS NULL")
        .select(*dump.columns)
        for dump in formats
    ]


def _run_ingest(site: Site, dump: str) -> DataFrame:
    (dump_dir,) = site.unpack_dumps(dump)
    output_dir = create_scratch_dir(site.spark, "ingest")
    return ingest.ingest_dump(site.spark, dump, dump_dir, output_dir).output
