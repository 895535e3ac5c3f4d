"""Checkpoint stages with input fingerprints so that a restarted job can reuse them."""

import hashlib
import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from karmalens.functions.numbers import exact_sum
from karmalens.operators.unions import union_by_name
from karmalens.sources import storage
from karmalens.sources.files import list_files
from karmalens.sources.outputs import resolve_output_path, publish_table

_COMMIT_MARKER = "_stage.json"


def fingerprint(*dependencies: Any) -> str:
    """Return a SHA-256 digest of a stage's dependencies."""
    return hashlib.sha256(json.dumps(dependencies).encode()).hexdigest()


def files_fingerprints(spark: SparkSession, *paths: str | None) -> list[str]:
    """Return a digest of the file names, sizes and modification times under each path.

    Per-file hashes are summed in Spark, so only one row per path is collected to the driver.
    """
    listing_dfs = (
        list_files(spark, path).selectExpr(f"{index} AS input", "xxhash64(*) AS entry")
        for index, path in enumerate(paths)
        if path
    )
    hash_sums = dict(
        union_by_name(*listing_dfs).groupBy("input").agg(exact_sum("entry")).collect()
    )
    return [
        fingerprint(bool(path), str(hash_sums.get(index)))
        for index, path in enumerate(paths)
    ]


@dataclass(frozen=True)
class StageStore:
    """A directory of Parquet stage tables, each complete only once its commit marker is written."""

    spark: SparkSession
    folder: str

    def write(self, stage: str, df: DataFrame) -> DataFrame:
        """Overwrite a stage's table and return the stored rows, without committing the stage."""
        return publish_table(df, self.folder, stage)

    def complete(self, stage: str, schema: StructType, input_fingerprint: str) -> None:
        """Write the commit marker, recording that all of the stage's outputs have been written."""
        marker = {"made_from": input_fingerprint, "schema": schema.jsonValue()}
        storage.write_json(
            self.spark, storage.join(self.folder, stage, _COMMIT_MARKER), marker
        )

    def is_current(self, stage: str, input_fingerprint: str) -> bool:
        """Return whether the stage is committed with the given input fingerprint."""
        marker = self._receipt(stage)
        return marker is not None and marker["made_from"] == input_fingerprint

    def read(self, stage: str) -> DataFrame:
        """Read a committed stage using the schema in its commit marker."""
        marker = self._receipt(stage)
        if marker is None:
            raise FileNotFoundError(f"stage {stage} in {self.folder} is not complete")
        schema = StructType.fromJson(marker["schema"])
        return self.spark.read.schema(schema).parquet(self._locate(stage))

    def _locate(self, stage: str) -> str:
        return resolve_output_path(self.spark, storage.join(self.folder, stage))

    def _receipt(self, stage: str) -> dict[str, Any] | None:
        path = storage.join(self._locate(stage), _COMMIT_MARKER)
        return (
            storage.read_json(self.spark, path)
            if storage.exists(self.spark, path)
            else None
        )
