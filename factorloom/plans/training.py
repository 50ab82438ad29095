"""Train models, save them for later scoring, and generate predictions."""

import datetime as dt
import logging

from pyspark.sql import DataFrame

from factorloom.functions.sql import day, with_columns
from factorloom.models import direction, interactions, ridge, style_clusters
from factorloom.operators.factors import LABEL_COLUMN, get_factor_names
from factorloom.sources.folders import Folder
from factorloom.sources.parquet import publish, overwrite_table
from factorloom.sources.scratch import materialize

log = logging.getLogger(__name__)


def train_ridge(factors: DataFrame, target: Folder, penalty: float = 0.01) -> DataFrame:
    """Fit a ridge regression on all labelled rows, then save and return the factor weights."""
    return publish(
        ridge.fit_ridge(ridge.build_ridge_examples(factors), penalty).coalesce(1),
        target,
    )


def train_walk_forward(
    factors: DataFrame, target: Folder, penalty: float = 0.01
) -> DataFrame:
    """Fit and save weights for each month using only earlier data, and return the out-of-sample predictions."""
    examples = ridge.build_ridge_examples(factors)
    weights = ridge.fit_walk_forward(examples, penalty)
    overwrite_table(weights.coalesce(1), target)
    return ridge.predict_returns(examples, weights)


def train_direction_classifier(
    factors: DataFrame, split_date: dt.date, target: Folder
) -> DataFrame:
    """Train and save the classifier on rows before ``split_date``, and return the holdout rows with ``p_up``."""
    train_df, test_df = _split_train_test(factors, split_date)
    model = direction.fit_direction(train_df, get_factor_names(factors))
    if model is None:
        log.warning(
            "no direction model: the rows before %s don't have both labels", split_date
        )
        return with_columns(test_df.limit(0), p_up="double(NULL)")
    overwrite_table(model.to_table(target.spark).coalesce(1), target)
    predictions = model.predict(test_df)
    _publish_metrics(direction.evaluate_direction(predictions), target)
    return predictions


def train_return_model(
    factors: DataFrame, split_date: dt.date, target: Folder
) -> DataFrame:
    """Train and save the interaction model on rows before ``split_date``, and return holdout predictions."""
    train_df, test_df = _split_train_test(factors, split_date)
    model = interactions.fit_interactions(train_df, get_factor_names(factors))
    overwrite_table(model.to_table(target.spark), target)
    predictions = model.predict(test_df)
    _publish_metrics(interactions.compute_prediction_errors(predictions), target)
    return predictions


def cluster_fund_styles(bars: DataFrame, target: Folder, k: int = 4) -> DataFrame:
    """Cluster funds by style, save the centroids and return each fund's cluster assignment."""
    assignments = style_clusters.cluster_styles(
        materialize(style_clusters.compute_style_features(bars)), k
    )
    overwrite_table(style_clusters.compute_cluster_centroids(assignments), target)
    return assignments


def get_metrics_folder(model_folder: Folder) -> Folder:
    """Return the folder that stores a saved model's holdout metrics."""
    return model_folder.parent / f"{model_folder.name}_quality"


def _publish_metrics(metrics: DataFrame, model_folder: Folder) -> None:
    log.info(
        "%s on later rows: %s",
        model_folder.name,
        publish(metrics, get_metrics_folder(model_folder)).first().asDict(),
    )


def _split_train_test(
    factors: DataFrame, split_date: dt.date
) -> tuple[DataFrame, DataFrame]:
    df = materialize(factors)
    is_before_split = f"trade_date < {day(split_date)}"
    return df.filter(f"{is_before_split} AND {LABEL_COLUMN} IS NOT NULL"), df.filter(
        f"NOT {is_before_split}"
    )
