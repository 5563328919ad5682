"""Predict the probability that a company reports a loss next year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import clamp, ratio
from ledgerloom.models import LAST_TRAINING_YEAR
from ledgerloom.models.features import next_year, trailing_mean, with_features
from ledgerloom.operators import trends
from ledgerloom.rules import BANK, INSURER
from ledgerloom.session import materialise

# Bound ratios with fixed transforms rather than fitted statistics, which could leak data from later years.
_ROA = f"tanh(10 * {trends.ROA})"
_MARGIN = f"tanh(5 * {trends.NET_MARGIN})"
_FEATURES = (
    _ROA,
    _MARGIN,
    trailing_mean(_ROA, 5),
    trailing_mean(_MARGIN, 5),
    "net_income < 0",
    trailing_mean("double(net_income < 0)", 5),
    f"tanh(5 * {ratio('ebit', 'revenue')})",
    f"tanh(10 * {ratio('cfo', 'total_assets')})",
    clamp(ratio("equity", "total_assets"), -1.0, 1.0),
    f"category = '{BANK}'",
    f"category = '{INSURER}'",
)


def predict_loss_probabilities(
    accounts: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Fit a logistic regression on the training years and predict a loss ``probability`` for each later company-year.

    ``next_loss`` is the actual outcome, or null if the next year was not filed.
    """
    labelled = with_features(accounts, _FEATURES).selectExpr(
        "company_id", "year", f"{next_year('net_income')} < 0 AS next_loss", "features"
    )
    examples = materialise(labelled)
    train_df = examples.filter(
        f"year <= {last_training_year} AND next_loss IS NOT NULL"
    )
    test_df = examples.filter(f"year > {last_training_year}")
    train_count, loss_count = train_df.selectExpr(
        "count(*)", "count_if(next_loss)"
    ).first()
    if loss_count in (0, train_count):
        return test_df.drop("features").withColumn(
            "probability", F.lit((loss_count + 1) / (train_count + 2))
        )
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    model = estimator.fit(train_df.selectExpr("features", "double(next_loss) AS label"))
    loss_probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(test_df).select(
        "company_id", "year", "next_loss", loss_probability
    )


def evaluate_loss_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of known ``outcomes`` and the area under the ROC curve."""
    labelled = predictions.filter("next_loss IS NOT NULL").selectExpr(
        "probability", "double(next_loss) AS label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return labelled.select(
        F.count("*").alias("outcomes"), F.lit(auc).alias("area_under_roc")
    )
