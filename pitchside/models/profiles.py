"""Cluster team seasons into playing profiles by draw rate, no-draw streaks and goals."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, max_by, sqrt, struct, when

from pitchside.schemas import TEAM_SEASON_KEY
from pitchside.sources.scratch import materialize
from pitchside.sources.versions import get_latest_version, new_version

PROFILE_FEATURES = ("draws_pcts", "no_draw_max", "goals_mean", "goals_diff")
DEFAULT_NUM_CLUSTERS = 5

_SEED = 7
# K-means converges once no centre moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02
_SCALED_COLUMNS = [f"scaled_{name}" for name in PROFILE_FEATURES]

Centres = dict[int, list[float]]


def cluster_teams(
    performance: DataFrame, path: str, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Assign each team season a ``cluster_id`` and its ``distance`` from the cluster centre.

    The `PROFILE_FEATURES` are standardized first. The scaling parameters and cluster centres are
    saved to ``path`` and can be read back with `load_profiles`.
    """
    teams = materialize(performance.select(*TEAM_SEASON_KEY, *PROFILE_FEATURES))
    scaling = _fit_scaling(teams)
    standardized = (_standardize(name, **params) for name, params in scaling.items())
    scaled_teams = teams.withColumns(dict(zip(_SCALED_COLUMNS, standardized)))
    clustered, centres = _fill_empty_clusters(
        _run_k_means(scaled_teams, num_clusters), num_clusters
    )
    with new_version(teams.sparkSession, path) as version:
        version.details.update(scaling=scaling, centres=centres)
    return _with_distance(clustered, centres).drop(*_SCALED_COLUMNS)


def load_profiles(spark: SparkSession, path: str) -> dict:
    """Load the per-feature ``scaling`` and the standardized ``centres`` keyed by cluster id."""
    version = get_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no profiles at {path}")
    return version.details


def _fit_scaling(teams: DataFrame) -> dict[str, dict[str, float]]:
    moments = [
        f"""struct(avg({name}) AS mean,
                   if(min({name}) < max({name}), stddev_pop({name}), 0) AS deviation) AS {name}"""
        for name in PROFILE_FEATURES
    ]
    return teams.selectExpr(*moments).first().asDict(recursive=True)


def _standardize(name: str, mean: float, deviation: float) -> Column:
    return (col(name) - mean) / deviation if deviation else lit(0.0)


def _run_k_means(scaled_teams: DataFrame, num_clusters: int) -> DataFrame:
    if scaled_teams.isEmpty():
        return scaled_teams.withColumn("cluster_id", lit(0))
    vectors = scaled_teams.withColumn(
        "features", array_to_vector(array(*_SCALED_COLUMNS))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=_SEED,
        tol=_CONVERGENCE_TOLERANCE,
        solver="row",
        predictionCol="cluster_id",
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def _fill_empty_clusters(
    clustered: DataFrame, num_clusters: int
) -> tuple[DataFrame, Centres]:
    """Reseed each cluster that k-means left empty with the point farthest from its own centre."""
    centres = _compute_centres(clustered)
    for empty_cluster_id in sorted(set(range(num_clusters)) - set(centres)):
        point = array(*_SCALED_COLUMNS)
        cluster_flags = clustered.groupBy("cluster_id").agg(
            (F.min(point) < F.max(point)).alias("is_mixed")
        )
        candidates = _with_distance(clustered, centres).join(
            cluster_flags.where("is_mixed"), "cluster_id"
        )
        farthest = candidates.agg(max_by(point, struct("distance", point))).first()[0]
        if farthest is None:
            break
        new_cluster_id = when(point == lit(farthest), empty_cluster_id).otherwise(
            col("cluster_id")
        )
        clustered = clustered.withColumn("cluster_id", new_cluster_id)
        centres = _compute_centres(clustered)
    return clustered, centres


def _compute_centres(clustered: DataFrame) -> Centres:
    means = clustered.groupBy("cluster_id").avg(*_SCALED_COLUMNS).collect()
    return {cluster_id: centre for cluster_id, *centre in sorted(means)}


def _with_distance(clustered: DataFrame, centres: Centres) -> DataFrame:
    distances = [
        when(
            col("cluster_id") == cluster_id,
            sqrt(
                sum(
                    (col(name) - mean) ** 2
                    for name, mean in zip(_SCALED_COLUMNS, centre)
                )
            ),
        )
        for cluster_id, centre in centres.items()
    ]
    return clustered.withColumn(
        "distance", coalesce(*distances, lit(None).cast("double"))
    )
