"""ML queries over the extract. Predictive models train on the years before the holdout year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemart.learning import forecast, status, territories, zones
from casemart.plans.star import with_date
from casemart.sources.tables import read_incidents
from casemart.workspace import new_temp_path

HOLDOUT_START_DATE = date(2024, 1, 1)


def _split_train_test(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    dated_rows = with_date(incidents)
    is_holdout = col("date") >= HOLDOUT_START_DATE
    return dated_rows.filter(~is_holdout), dated_rows.filter(is_holdout)


def location_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into 24 compact zones, as an alternative to the administrative areas."""
    incidents = read_incidents(spark, data_dir)
    return zones.summarize_zones(incidents, zones.fit_centroids(incidents))


def predict_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a case outcome model, then score the holdout cases."""
    train_df, test_df = _split_train_test(read_incidents(spark, data_dir))
    model_path = new_temp_path(spark, "model")
    status.train(train_df, model_path)
    return status.score(
        test_df.select("case_id", *status.FEATURES, "case_status_code"), model_path
    )


def impute_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the area of each geolocated point from its coordinates."""
    incidents = read_incidents(spark, data_dir)
    train_df, _ = _split_train_test(incidents)
    return territories.predict_areas(train_df, territories.count_by_point(incidents))


def forecast_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly counts per area for the holdout year."""
    return forecast.forecast_year(
        read_incidents(spark, data_dir), HOLDOUT_START_DATE.year
    )
