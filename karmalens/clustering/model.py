"""The centroid model, its cluster labels and versioned persistence."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession

from karmalens.schemas import BAD, FEATURE_COLUMNS, GOOD
from karmalens.sources.documents import DocumentLog

Vector = tuple[int, ...]


@dataclass(frozen=True)
class Model:
    """Centroids for clusters numbered from 1, each holding the four features in order."""

    centroids: tuple[Vector, ...]

    @classmethod
    def from_rows(cls, rows: Iterable[Row | Mapping[str, int]]) -> "Model":
        """Build a model from rows with the four feature columns, given in cluster order."""
        return cls(
            tuple(tuple(row[feature] for feature in FEATURE_COLUMNS) for row in rows)
        )

    @property
    def scores(self) -> list[int]:
        """The sum of each centroid's features."""
        return [sum(centroid) for centroid in self.centroids]

    @property
    def ranking(self) -> list[int]:
        """Cluster numbers sorted by descending centroid score, with the lower number first on ties."""
        scores = self.scores
        return sorted(
            range(1, len(scores) + 1), key=lambda cluster: -scores[cluster - 1]
        )

    def label_of(self, cluster: int) -> str:
        """Return Good for the top-ranked cluster and Bad for any other."""
        return GOOD if cluster == self.ranking[0] else BAD

    def label_sql(self, cluster_expr: str = "cluster") -> str:
        """Return a SQL expression that maps a cluster number to its label."""
        return f"if({cluster_expr} = {self.ranking[0]}, '{GOOD}', '{BAD}')"


def save_model(spark: SparkSession, model: Model, model_dir: str) -> int:
    """Save a model as a new version, retaining earlier ones, and return the version number."""
    clusters = [
        {
            "cluster": cluster,
            "label": model.label_of(cluster),
            **dict(zip(FEATURE_COLUMNS, centroid)),
        }
        for cluster, centroid in enumerate(model.centroids, start=1)
    ]
    return DocumentLog(spark, model_dir).append(clusters)


def load_model(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> Model:
    """Load a saved model, defaulting to the latest version."""
    return Model.from_rows(DocumentLog(spark, model_dir).read(version))
