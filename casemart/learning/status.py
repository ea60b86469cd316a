"""Predict case status from categorical codes with a naive Bayes classifier.

The model is a table of counts, so training takes one scan and the saved model can be queried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from casemart.operators.counting import count_by, most_frequent, sum_by, total
from casemart.operators.joins import MeasuredTable, lookup
from casemart.operators.reshaping import unpivot_as_strings
from casemart.sources.sinks import write_parquet
from casemart.workspace import stage

FEATURES = ("area_code", "crime_code", "premis_code", "weapon_code")

# Pseudocount per feature value, distributed by class prior, to limit the influence of rare values.
SMOOTHING = 20


def train(incidents: DataFrame, model_path: str) -> None:
    """Write the co-occurrence counts of each feature value, including null, with each status."""
    labeled = incidents.filter("case_status_code IS NOT NULL")
    features = unpivot_as_strings(labeled, FEATURES, keep=["case_status_code"])
    write_parquet(
        count_by(features, "column_name", "value", "case_status_code"), model_path
    )


def load_model(spark: SparkSession, model_path: str) -> DataFrame:
    schema = "column_name string, value string, case_status_code string, n long"
    return spark.read.schema(schema).parquet(model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_status`` and its probability, ``confidence``.

    Unseen feature values are ignored. Both columns are null if the training data was empty.

    Each distinct feature combination is scored once, and only against statuses that co-occurred
    with one of its values. Other statuses score their prior, so only the most frequent of those
    can be predicted.
    """
    model = load_model(df.sparkSession, model_path)
    status_counts = MeasuredTable(
        sum_by(model.filter(col("column_name") == FEATURES[0]), "case_status_code"),
        cases=total("n"),
        usual=most_frequent("case_status_code"),
        usual_prior=F.max("n") / F.sum("n"),
    )
    num_cases, majority_status, majority_prior = map(
        status_counts.metrics.get, ("cases", "usual", "usual_prior")
    )
    feature_weights = (
        status_counts.lookup(model, ["case_status_code"], n="of_status")
        .withColumn("prior", try_divide("of_status", lit(num_cases)))
        .withColumn("weight", log1p(col("n") / (SMOOTHING * col("prior"))))
        .drop("n", "of_status")
    )
    features = stage(df.select(*FEATURES).distinct()).withColumn(
        "codes", struct(*FEATURES)
    )
    features = unpivot_as_strings(features, FEATURES, keep=["codes"])
    best_scores = (
        lookup(
            features, feature_weights, ["column_name", "value"], "inner", null_safe=True
        )
        .groupBy("codes", "case_status_code", "prior")
        .agg(expr("prior * exp(sum(weight)) AS odds"))
        .groupBy("codes")
        .agg(
            expr("min(struct(-odds, -prior, case_status_code, odds)) AS best"),
            expr("1 + sum(odds - prior) AS all_odds"),
        )
    )
    use_majority = col("best.odds") < lit(majority_prior)
    predictions = best_scores.select(
        "codes.*",
        when(use_majority, majority_status)
        .otherwise(col("best.case_status_code"))
        .alias("predicted_status"),
        least(greatest("best.odds", lit(majority_prior)) / col("all_odds"), lit(1.0)),
    ).toDF(*FEATURES, "predicted_status", "confidence")
    scored = lookup(df, stage(predictions), FEATURES, null_safe=True)
    defaults = {"predicted_status": majority_status, "confidence": majority_prior}
    return scored.fillna(defaults) if num_cases else scored
