"""Train the total estimator once on feed history, for reuse by streams and small batch runs."""

from pyspark.sql import DataFrame

from tillhouse.operators import estimators
from tillhouse.operators.imputation import impute_algebraic
from tillhouse.operators.records import select_sales


def load_or_train_estimator(history: DataFrame, folder: str) -> estimators.Estimator:
    """Load the estimator from ``folder``, first training it on ``history`` if none is saved."""
    spark = history.sparkSession
    if not estimators.has_estimator(spark, folder):
        estimator = estimators.fit_estimator(impute_algebraic(select_sales(history)))
        estimators.save_estimator(spark, estimator, folder)
    return estimators.load_estimator(spark, folder)
