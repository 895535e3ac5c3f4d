"""Versioned JSON documents for models and checkpoints of long-running computations."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from karmalens.sources import storage


@dataclass(frozen=True)
class DocumentLog:
    """An append-only directory of small, immutable JSON documents, versioned from 0."""

    spark: SparkSession
    folder: str

    def numbers(self) -> list[int]:
        """Return the stored version numbers in ascending order."""
        stems = (
            name.removesuffix(".json")
            for name in storage.list_names(self.spark, self.folder)
        )
        return sorted(int(stem) for stem in stems if stem.isdigit())

    def has(self, version: int) -> bool:
        """Return whether the given version exists."""
        return storage.exists(self.spark, self._path(version))

    def write(self, version: int, document: Any) -> None:
        """Write a document as the given version, which must not already exist."""
        storage.write_json(self.spark, self._path(version), document)

    def append(self, document: Any) -> int:
        """Write a document as the next version and return its version number."""
        version = max(self.numbers(), default=-1) + 1
        self.write(version, document)
        return version

    def read(self, version: int | None = None) -> Any:
        """Read a document, defaulting to the latest version."""
        if version is None:
            version = max(self.numbers(), default=0)
        if not self.has(version):
            raise FileNotFoundError(self._path(version))
        return storage.read_json(self.spark, self._path(version))

    def read_all(self) -> list[Any]:
        """Read all documents, oldest first."""
        return [self.read(version) for version in self.numbers()]

    def _path(self, version: int) -> str:
        return storage.join(self.folder, f"{version:06d}.json")
