"""K-means clustering of users by hourly shopping activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clickloom.distributed.scratch import materialize
from clickloom.functions.actions import USER_KEYS
from clickloom.functions.columns import aggregate, project
from clickloom.operators.rhythm import HOUR_SHARES
from clickloom.sources.store import TableStore
from clickloom.windows import DateWindow

_PROFILE = f"array({', '.join(HOUR_SHARES)})"


def user_rhythm_clusters(
    actions: DataFrame, store: TableStore, window: DateWindow, k: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster hourly profiles with k-means and return each user's cluster and distance from its mean profile.

    The mean profiles and sizes of the clusters are saved to the `rhythm_clusters` table.
    """
    users = materialize(
        aggregate(actions, USER_KEYS, {"row_count": "count(*)"} | HOUR_SHARES)
    )
    assigned = (
        project(users, ["*"], {"cluster_id": "0"})
        if users.isEmpty()
        else _assign_clusters(users, k, seed)
    )

    agg_exprs = {"users": "count(*)"} | {
        share: f"avg({share})" for share in HOUR_SHARES
    }
    cluster_stats = store.save(
        "rhythm_clusters", aggregate(assigned, ["cluster_id"], agg_exprs), window.label
    )
    # Safe to broadcast: there are at most `k` centroids, regardless of the number of users.
    centroids = broadcast(project(cluster_stats, ["cluster_id"], {"centre": _PROFILE}))
    squared_distance = " + ".join(
        f"pow({share} - centre[{hour}], 2)" for hour, share in enumerate(HOUR_SHARES)
    )
    joined = assigned.join(centroids, "cluster_id")
    return project(
        joined,
        [*USER_KEYS, "row_count", "cluster_id"],
        {"distance": f"sqrt({squared_distance})"},
    )


def _assign_clusters(users: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign each user a `cluster_id`. All `k` clusters are used unless there are fewer distinct profiles.

    Initial centroids are sampled, so k-means can return too few clusters when a few profiles dominate. In that case,
    the profile farthest from its centroid becomes a new centroid. Each such step lowers the sum of distances, so the
    loop terminates.
    """
    # The default block solver fails when initialized with fewer than k centroids.
    k_means = KMeans(k=k, seed=seed, tol=5e-3, solver="row")
    model = k_means.fit(users.select(array_to_vector(expr(_PROFILE)).alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    agg_exprs = {
        "mixed": f"min({_PROFILE}) < max({_PROFILE})",
        "farthest": f"max(struct(gap, {_PROFILE} AS profile))",
    }
    while True:
        assigned = _with_nearest_centroid(users, centroids)
        nonempty_clusters = sorted(
            aggregate(assigned, ["cluster_id"], agg_exprs).collect()
        )
        candidates = [
            cluster.farthest for cluster in nonempty_clusters if cluster.mixed
        ]
        if len(nonempty_clusters) == k or not candidates:
            return assigned
        centroids = [
            *(centroids[cluster.cluster_id] for cluster in nonempty_clusters),
            max(candidates).profile,
        ]


def _with_nearest_centroid(users: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centroid as `cluster_id`, and the squared distance from it as `gap`."""
    distances = (
        " + ".join(
            f"pow({share} - {value!r}D, 2)" for share, value in zip(HOUR_SHARES, c)
        )
        for c in centroids
    )
    with_distances = project(users, ["*"], {"gaps": f"array({', '.join(distances)})"})
    nearest_exprs = {
        "cluster_id": "int(array_position(gaps, array_min(gaps))) - 1",
        "gap": "array_min(gaps)",
    }
    return project(with_distances, users.columns, nearest_exprs)
