"""Read a job's text inputs, returning valid rows and quarantining and counting rejected rows."""

import logging
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when

from karmalens.functions.layouts import LineLayout
from karmalens.operators import dumps, stage_lines
from karmalens.operators.unions import union_by_name
from karmalens.sources import storage
from karmalens.sources.outputs import resolve_output_path, publish_table
from karmalens.sources.scratch import cached
from karmalens.sources.standard_catalog import create_standard_catalog
from karmalens.sources.text import read_lines

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"

_QUARANTINE_COLUMNS = ("file_name", "record", "reject_reason")


def write_quarantine(
    rejected_df: DataFrame, output_dir: str, source: str
) -> dict[str, int]:
    """Write rejected rows to the ``quarantine/<source>`` table and return counts by reason."""
    quarantine_df = publish_table(
        rejected_df, storage.join(output_dir, QUARANTINE), source
    )
    counts = dict(sorted(quarantine_df.groupBy("reject_reason").count().collect()))
    log.info(
        "%s: set aside %d unusable records %s",
        source,
        sum(counts.values()),
        counts or "",
    )
    return counts


class TextInputs(ExitStack):
    """Context manager that reads and validates a job's text inputs.

    Each input is parsed once. Its typed columns and the raw text of rejected rows are cached
    until the ``with`` block exits. Rejected rows are written to the job's quarantine, and
    ``rejects`` holds their counts by input and reason.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__()
        self.spark = spark
        self._output_dir = output_dir
        self.rejects: dict[str, dict[str, int]] = {}

    def dump(self, path: str, dump_format: dumps.DumpFormat) -> DataFrame:
        """Read a raw dump and return its valid records."""
        parsed_df = dumps.parse_dump(read_lines(self.spark.read, path), dump_format)
        return self.screen(parsed_df, dump_format.name, dump_format.columns)

    def tallies(
        self,
        path: str,
        dump_format: dumps.DumpFormat,
        parsed_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the distinct valid records of a raw dump, with their counts in ``records``.

        Valid records are aggregated before caching, so only rejects are cached individually.
        Pass an already cached ``parsed_df`` to avoid reading the dump again.
        """
        if parsed_df is not None:
            valid_df = self.set_aside(parsed_df, dump_format.name, dump_format.columns)
            return valid_df.groupBy(*dump_format.columns).agg(
                count("*").alias("records")
            )
        parsed_df = dumps.parse_dump(read_lines(self.spark.read, path), dump_format)
        reject_id = when(
            col("reject_reason").isNotNull(), monotonically_increasing_id()
        )
        pruned_df = _drop_valid_text(parsed_df, dump_format.columns).withColumn(
            "reject_no", reject_id
        )
        counts_df = pruned_df.groupBy(*pruned_df.columns).agg(
            count("*").alias("records")
        )
        return self.screen(
            counts_df, dump_format.name, [*dump_format.columns, "records"]
        )

    def catalog(self, path: str | None) -> DataFrame:
        """Return a catalog file's valid entries, or the standard catalog if no path is given."""
        return (
            self.dump(path, dumps.CATALOG)
            if path
            else create_standard_catalog(self.spark)
        )

    def stage(self, path: str, layout: LineLayout) -> DataFrame:
        """Read an exported stage directory and return its valid rows."""
        return self.screen(self._parse_stage(path, layout), layout.name, layout.columns)

    def stages(self, paths: Mapping[LineLayout, str]) -> DataFrame:
        """Union the valid rows of several stage directories, adding a ``layout`` column."""
        parsed_df = union_by_name(
            *(
                self._parse_stage(path, layout).withColumn("layout", lit(layout.name))
                for layout, path in paths.items()
            )
        )
        widest_first = sorted(paths, key=lambda layout: -len(layout.columns))
        columns = dict.fromkeys(
            column for layout in widest_first for column in layout.columns
        )
        return self.screen(parsed_df, "stages", ["layout", *columns])

    def screen(
        self, parsed_df: DataFrame, source: str, columns: list[str]
    ) -> DataFrame:
        """Cache parsed rows, quarantine the rejects and return ``columns`` of the valid rows."""
        cached_df = self.enter_context(cached(_drop_valid_text(parsed_df, columns)))
        return self.set_aside(cached_df, source, columns)

    def set_aside(
        self, cached_df: DataFrame, source: str, columns: list[str]
    ) -> DataFrame:
        """Quarantine the rejects in a cached DataFrame and return ``columns`` of the valid rows."""
        rejected_df = cached_df.filter("reject_reason IS NOT NULL").select(
            *_QUARANTINE_COLUMNS
        )
        self.rejects[source] = write_quarantine(rejected_df, self._output_dir, source)
        return cached_df.filter("reject_reason IS NULL").select(*columns)

    def _parse_stage(self, path: str, layout: LineLayout) -> DataFrame:
        lines_df = read_lines(self.spark.read, resolve_output_path(self.spark, path))
        return stage_lines.parse_lines(lines_df, layout).withColumnRenamed(
            "line_text", "record"
        )


def _drop_valid_text(parsed_df: DataFrame, columns: list[str]) -> DataFrame:
    return dumps.nullify_unless_rejected(parsed_df, "file_name", "record").select(
        *columns, *_QUARANTINE_COLUMNS
    )
