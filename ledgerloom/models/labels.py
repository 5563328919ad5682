"""Train a classifier on rule-labelled cash-flow descriptions to suggest labels for those the rules miss."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import array_literal, to_named_columns, is_in
from ledgerloom.models import LAST_TRAINING_YEAR
from ledgerloom.operators.accounts import (
    CASH_FLOW_TEXT_ACCOUNTS,
    select_cash_flow_details,
)
from ledgerloom.session import materialise

LABELS = ("none", *CASH_FLOW_TEXT_ACCOUNTS)

# Character 4-grams are robust to typos. Prefixing each with its section lets the same word carry
# different weights in different sections.
_CHAR_NGRAMS = "transform(regexp_extract_all(' ' || description || ' ', '(?s)(?=(.{4}))', 1), gram -> section || gram)"
_NUM_HASH_FEATURES = 1 << 15


def predict_labels(
    labelled_lines: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return each description filed after the training period with its ``rule_label``, prediction and confidence.

    Lines are first deduplicated by description and weighted by the square root of their frequency,
    so common descriptions count more without dominating the fit.
    """
    rule_label = f"IF({is_in('account', CASH_FLOW_TEXT_ACCOUNTS)}, account, 'none')"
    by_description = select_cash_flow_details(labelled_lines).groupBy(
        "section", "description", *to_named_columns(rule_label=rule_label)
    )
    description_counts = materialise(
        by_description.agg(
            *to_named_columns(
                seen=f"count_if(year <= {last_training_year})",
                line_count=f"count_if(year > {last_training_year})",
            )
        )
    )
    examples = HashingTF(
        inputCol="grams",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    ).transform(description_counts.selectExpr("*", f"{_CHAR_NGRAMS} AS grams"))
    scored = _classify(examples.filter("seen > 0"), examples.filter("line_count > 0"))
    return scored.select(
        "section", "description", "rule_label", "line_count", "predicted", "confidence"
    )


def _classify(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``confidence`` to ``test_df``. Predict a constant if training has fewer than two classes."""
    classes = sorted(
        label for (label,) in train_df.select("rule_label").distinct().collect()
    )
    if len(classes) < 2:
        fallback_label, confidence = (
            (classes[0], 1.0) if classes else (LABELS[0], 1 / len(LABELS))
        )
        return test_df.selectExpr(
            "*", f"'{fallback_label}' AS predicted", f"{confidence}D AS confidence"
        )
    weighted_examples = train_df.selectExpr(
        "features",
        f"double(array_position({array_literal(classes)}, rule_label) - 1) AS label",
        "sqrt(seen) AS weight",
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=20
    ).fit(weighted_examples)
    scored = model.transform(test_df).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )
    return scored.selectExpr(
        "*", f"{array_literal(classes)}[int(prediction)] AS predicted"
    )


def compute_label_agreement(predictions: DataFrame) -> DataFrame:
    """Return, for each rule label, the line count and the fraction of lines where the model agrees."""
    return predictions.groupBy("rule_label").agg(
        *to_named_columns(
            lines="sum(line_count)",
            agreement="sum(IF(predicted = rule_label, line_count, 0)) / sum(line_count)",
        )
    )
