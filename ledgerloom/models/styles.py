"""Cluster company-years into financial styles by size, profitability, turnover and capital strength."""

from pyspark.sql import DataFrame

from ledgerloom.algorithms.kmeans import kmeans
from ledgerloom.analysis.peers import PEER_FEATURES
from ledgerloom.functions.sql import to_named_columns


def cluster_styles(profiles: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Add the k-means ``cluster`` and the ``distance`` to its centroid to each row of ``style_profiles``."""
    return kmeans(profiles, list(PEER_FEATURES), num_clusters)


def describe_styles(clustered: DataFrame) -> DataFrame:
    """Return the member count and feature means of each cluster."""
    means = {feature: f"avg({feature})" for feature in PEER_FEATURES}
    return clustered.groupBy("cluster").agg(
        *to_named_columns(members="count(*)", **means)
    )
