"""Cluster funds into peer groups by volatility, trading range and volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from factorloom.functions.sql import aggregate, with_columns
from factorloom.models.linear import Scaling
from factorloom.operators.panel import drop_missing

STYLE_FEATURES = ("sd_change", "mean_range", "mean_log_vol")

# Stop trying new seeds once the clusters explain this fraction of the variance.
_GOOD_FIT_THRESHOLD = 0.55


def compute_style_features(bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Compute the style features of each fund with at least ``min_bars`` valid bars."""
    valid_bars = drop_missing(bars, ["pct_chg", "high", "low"]).filter(
        "pre_close > 0 AND vol >= 0"
    )
    styles = aggregate(
        valid_bars,
        ["ts_code"],
        _bars="count(*)",
        sd_change="stddev_samp(pct_chg)",
        mean_range="avg((high - low) / pre_close)",
        mean_log_vol="avg(log1p(vol))",
    )
    return styles.filter(f"_bars >= {min_bars}").drop("_bars")


def cluster_styles(styles: DataFrame, k: int = 4, max_attempts: int = 5) -> DataFrame:
    """Add ``cluster_no`` to a materialised style table, using k-means on the standardised features.

    k-means can converge to a poor local optimum, so a poor fit is retried with other seeds and the
    best model is kept.
    """
    scaling = Scaling.of(styles, STYLE_FEATURES)
    n_varying = sum(stddev is not None for stddev in scaling.deviations)
    if not n_varying:
        return with_columns(styles, cluster_no="0")

    features_df = styles.withColumn(
        "features", array_to_vector(array(*map(expr, scaling.features())))
    )
    total_sum_squares = n_varying * (styles.count() - 1)
    models_by_cost = {}
    for seed in range(max_attempts):
        model = KMeans(k=k, seed=seed, maxIter=200, predictionCol="cluster_no").fit(
            features_df
        )
        n_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = model.summary.trainingCost / total_sum_squares
        models_by_cost[n_empty, unexplained_ratio] = model
        if not n_empty and unexplained_ratio <= 1 - _GOOD_FIT_THRESHOLD:
            break
    return models_by_cost[min(models_by_cost)].transform(features_df).drop("features")


def compute_cluster_centroids(clustered: DataFrame) -> DataFrame:
    """Return the size and feature means of each cluster."""
    mean_exprs = {name: f"avg({name})" for name in STYLE_FEATURES}
    return aggregate(clustered, ["cluster_no"], n_funds="count(*)", **mean_exprs)
