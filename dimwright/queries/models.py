"""Prediction queries based on the change log and account history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dimwright.models import lapse, rank, suspicion, volume
from dimwright.queries.workspace import Workspace
from dimwright.specs import PARTITION, ROW_ID


def rank_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a rank for every staged change, using a model trained on history before June 2024.

    Predictions impute missing ranks. An existing rank that differs from its prediction is worth reviewing.
    """
    tables = Workspace(spark, sf_dir)
    imputed_df = rank.impute_ranks(
        tables.read("accounts_stage"), tables.read("accounts_dim"), datetime(2024, 6, 1)
    )
    return imputed_df.select(PARTITION, ROW_ID, "rank", "predicted_rank", "filled_rank")


def change_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast hourly change volume for the week starting 22 June 2024 from the previous three weeks.

    Use it to size the cluster for mealtimes and weekends. Actual counts are included for comparison.
    """
    return volume.forecast_week(
        Workspace(spark, sf_dir).read("accounts_log"),
        date(2024, 6, 22),
        training_weeks=3,
    )


def account_lapse_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each account's probability of not ordering in June 2024, using a model trained on May's churn.

    Training uses point-in-time account attributes from the dimension's history, which avoids data leakage.
    """
    tables = Workspace(spark, sf_dir)
    orders_df = tables.read("delivery_orders")
    dim_df = tables.read("accounts_dim")
    return lapse.score_lapse_risk(
        orders_df, dim_df, learn_at=datetime(2024, 5, 1), score_at=datetime(2024, 6, 1)
    )


def suspicious_change_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an anomaly score and an explanation for each account change.

    Sorting by score surfaces likely account takeovers, so they can be investigated before loading.
    """
    return suspicion.score_changes(Workspace(spark, sf_dir).read("accounts_log"))
