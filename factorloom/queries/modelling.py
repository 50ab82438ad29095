"""Queries that fit models to factors and bars."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import select_columns
from factorloom.models import risk_parity
from factorloom.models.principal_components import principal_components
from factorloom.plans import training
from factorloom.queries.inputs import HOLDOUT_START_DATE, Inputs
from factorloom.sources.schemas import KEY_COLUMNS


def factor_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the eight bar factors."""
    return principal_components(Inputs(spark, data_dir).factors())


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-risk-contribution weights for each date's top-ten picks."""
    inputs = Inputs(spark, data_dir)
    return risk_parity.risk_parity_weights(inputs.scores(), inputs.typed("fund_bars"))


def ridge_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of the next return on the bar factors and return the saved weights."""
    inputs = Inputs(spark, data_dir)
    return training.train_ridge(inputs.factors(), inputs.new_warehouse().model("ridge"))


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict returns out of sample, refitting the weights each month."""
    inputs = Inputs(spark, data_dir)
    return training.train_walk_forward(
        inputs.factors(), inputs.new_warehouse().model("walk_forward")
    )


def direction_classifier(
    spark: SparkSession, data_dir: str, split_date: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability of a positive return for the holdout rows of the custom factor table."""
    inputs = Inputs(spark, data_dir)
    model_location = inputs.new_warehouse().model("direction")
    return select_columns(
        training.train_direction_classifier(
            inputs.panel("custom_factors"), split_date, model_location
        ),
        *KEY_COLUMNS,
        "p_up"
    )


def nonlinear_return_model(
    spark: SparkSession, data_dir: str, split_date: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict returns for the holdout rows of the custom factor table, modelling factor interactions."""
    inputs = Inputs(spark, data_dir)
    model_location = inputs.new_warehouse().model("interactions")
    predictions = training.train_return_model(
        inputs.panel("custom_factors"), split_date, model_location
    )
    return select_columns(predictions, *KEY_COLUMNS, "predicted_return")


def fund_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into four peer groups by volatility, trading range and volume."""
    inputs = Inputs(spark, data_dir)
    return training.cluster_fund_styles(
        inputs.panel("fund_bars"), inputs.new_warehouse().model("styles")
    )
