"""Cluster assignments under the score distance, represented as score ranges."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise


@dataclass(frozen=True)
class ScoreBands:
    """A mapping from score ranges to clusters.

    ``cuts[i]`` is the inclusive upper bound of the range assigned to ``clusters[i]``. Scores above
    the last cut map to the last entry. The default instance represents unassigned users.
    """

    cuts: tuple[int, ...] = ()
    clusters: tuple[int | None, ...] = (None,)

    def cluster_of(self, score: int) -> int | None:
        """Return the cluster assigned to a score."""
        return self.clusters[bisect_left(self.cuts, score)]

    def reassigned(self, centroid_scores: Sequence[int]) -> "ScoreBands":
        """Return the bands after reassigning every user to the nearest centroid score.

        A user keeps their current cluster unless another centroid is strictly closer. Remaining
        ties go to the highest cluster number.
        """
        candidate_cuts = set(self.cuts)
        for low, high in pairwise(sorted(set(centroid_scores))):
            # A score exactly halfway between two centroids needs a band of its own.
            candidate_cuts.update(((low + high - 1) // 2, (low + high) // 2))
        cuts = sorted(candidate_cuts)
        assignments = [
            self._nearest(score, centroid_scores)
            for score in get_representative_scores(cuts)
        ]
        boundary_indices = [
            i for i in range(len(cuts)) if assignments[i] != assignments[i + 1]
        ]
        return ScoreBands(
            tuple(cuts[i] for i in boundary_indices),
            (*(assignments[i] for i in boundary_indices), assignments[-1]),
        )

    def sql(self) -> str:
        """Return a SQL expression that maps a row's ``score`` to its cluster."""
        if not self.cuts:
            return str(self.clusters[0])
        branches = " ".join(
            f"WHEN score <= {cut} THEN {cluster}"
            for cut, cluster in zip(self.cuts, self.clusters)
        )
        return f"CASE {branches} ELSE {self.clusters[-1]} END"

    def _nearest(self, score: int, centroid_scores: Sequence[int]) -> int:
        current_cluster = self.cluster_of(score)
        return min(
            range(1, len(centroid_scores) + 1),
            key=lambda cluster: (
                abs(score - centroid_scores[cluster - 1]),
                cluster != current_cluster,
                -cluster,
            ),
        )


def get_representative_scores(cuts: Sequence[int]) -> list[int]:
    """Return one score from each range defined by the ascending ``cuts``."""
    return [*cuts, cuts[-1] + 1] if cuts else [0]
