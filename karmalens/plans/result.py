"""Result type and reporting helpers for batch jobs."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from karmalens.functions.layouts import LineLayout
from karmalens.operators.sampling import take_sample
from karmalens.operators.stage_lines import parse_lines, render_lines
from karmalens.sources.text import read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output path, reject counts by input and reason, and human-readable report.

    ``form`` is the line layout for text output, or the schema for Parquet output.
    """

    spark: SparkSession
    path: str
    form: LineLayout | StructType
    rejects: dict[str, dict[str, int]]
    report: list[str] = field(default_factory=list)

    @property
    def output(self) -> DataFrame:
        """The main output as a DataFrame. Text output has its typed columns plus ``line_text``."""
        if isinstance(self.form, StructType):
            return self.spark.read.schema(self.form).parquet(self.path)
        lines = parse_lines(read_lines(self.spark.read, self.path), self.form)
        return lines.select(*self.form.columns, "line_text")


def preview(df: DataFrame, layout: LineLayout) -> list[str]:
    """Log and return a deterministic sample of up to 100 output lines for manual inspection."""
    return log_report(
        [line for (line,) in render_lines(take_sample(df), layout).collect()]
    )


def log_report(lines: list[str]) -> list[str]:
    """Log each report line and return the lines unchanged."""
    for line in lines:
        log.info("%s", line)
    return lines
