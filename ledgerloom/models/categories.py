"""Predict a company's category from the statement lines it files.

The model is naive Bayes over a company's account codes and descriptions. It consists only of
counts, so subtracting a company's own contribution gives exactly the model trained on all other
companies. Every prediction is therefore leave-one-out, with a single training pass.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.functions.numbers import ratio
from ledgerloom.functions.sql import array_literal, to_named_columns
from ledgerloom.functions.text import normalise_text
from ledgerloom.rules import CATEGORIES
from ledgerloom.session import materialise


def impute_categories(filings: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each filer's ``registry_category`` (if any), ``predicted`` category and ``confidence``."""
    known_categories = sectors.filter("sector != ''").selectExpr(
        "company_id", "category AS registry_category"
    )
    features = materialise(
        skew_join(_extract_features(filings), known_categories, ["company_id"], "left")
    )
    count_columns = to_named_columns(
        **{
            category: f"count_if(registry_category = '{category}')"
            for category in CATEGORIES
        }
    )
    category_sizes = (
        features.select("company_id", "registry_category")
        .distinct()
        .agg(*count_columns)
        .first()
        .asDict()
    )
    with_counts = skew_join(
        features, features.groupBy("trait").agg(*count_columns), ["trait"]
    )
    scores_expr = f"array({', '.join(_held_out_score(category, category_sizes) for category in CATEGORIES)})"
    scored = with_counts.groupBy("company_id", "registry_category").agg(
        *to_named_columns(scores=scores_expr)
    )
    # Without training data all scores are null, so fall back to the first category.
    best_index = "int(coalesce(array_position(scores, array_max(scores)), 1)) - 1"
    softmax_denominator = "aggregate(scores, 0D, (total, score) -> total + coalesce(exp(score - array_max(scores)), 0D))"
    return scored.selectExpr(
        "company_id",
        "registry_category",
        f"{array_literal(CATEGORIES)}[{best_index}] AS predicted",
        f"coalesce({ratio('1D', softmax_denominator)}, 1D / {len(CATEGORIES)}) AS confidence",
    )


def _extract_features(filings: DataFrame) -> DataFrame:
    """Return hashes of each company's distinct account codes and (code, description) pairs."""
    distinct_lines = filings.select(
        "company_id", "account_code", "account_desc"
    ).distinct()
    feature_hashes = f"array(xxhash64(account_code), xxhash64(account_code, {normalise_text('account_desc')}))"
    return distinct_lines.selectExpr(
        "company_id", f"explode({feature_hashes}) AS trait"
    ).distinct()


def _held_out_score(category: str, category_sizes: Mapping[str, int]) -> str:
    """Build the SQL aggregate over a company's features that gives its leave-one-out log score for a category.

    Each feature row has one column per category, counting that category's companies with the feature.
    """
    own_counts = {name: f"int(registry_category <=> '{name}')" for name in CATEGORIES}
    feature_counts = {name: f"({name} - {own_counts[name]})" for name in CATEGORIES}
    company_counts = {
        name: f"({category_sizes[name]} - {own_counts[name]})" for name in CATEGORIES
    }
    # Smooth each rate toward the feature's overall rate. That rate is 0 if no other company has the
    # feature, so the logarithm is null and the feature is ignored in every category's score.
    overall_rate = ratio(
        " + ".join(feature_counts.values()), " + ".join(company_counts.values())
    )
    log_likelihood = f"ln(({feature_counts[category]} + {overall_rate}) / ({company_counts[category]} + 1))"
    # Lines from the same statement layout are highly correlated, so scale down the summed log-likelihood.
    scaled_log_likelihood = ratio(
        f"sum({log_likelihood})", f"sqrt(count({log_likelihood}))"
    )
    return f"ln({company_counts[category]}) + coalesce({scaled_log_likelihood}, 0D)"


def compute_category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the company count and prediction accuracy for each registry category."""
    return (
        predictions.filter("registry_category IS NOT NULL")
        .groupBy("registry_category")
        .agg(
            *to_named_columns(
                companies="count(*)",
                accuracy="avg(double(predicted = registry_category))",
            )
        )
    )
