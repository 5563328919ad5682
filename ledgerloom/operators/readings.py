"""Classify scores and ratios using conventional thresholds. A null input yields a null classification."""

from ledgerloom.functions.sql import literal


def _classify_by_thresholds(
    column: str, *thresholds: tuple[str, str], otherwise: str
) -> str:
    """Build a CASE expression that returns the label of the first comparison that ``column`` satisfies."""
    branches = " ".join(
        f"WHEN {column} {comparison}D THEN {literal(label)}"
        for comparison, label in thresholds
    )
    return f"CASE {branches} WHEN {column} IS NOT NULL THEN {literal(otherwise)} END"


ALTMAN_ZONE = _classify_by_thresholds(
    "altman_z", ("> 2.60", "SAFE"), ("> 1.10", "GREY"), otherwise="DISTRESS"
)
F_SCORE_BAND = _classify_by_thresholds(
    "f_score", (">= 8", "HIGH"), ("<= 2", "LOW"), otherwise="MIDDLE"
)
BENEISH_SUSPECT = "(beneish_m > -2.22D)"

CLASSIFICATIONS = {
    "distress": ALTMAN_ZONE,
    "strength": F_SCORE_BAND,
    "suspect_earnings": BENEISH_SUSPECT,
    "cash_generation": _classify_by_thresholds(
        "cfo_margin", ("> 0.15", "STRONG"), otherwise="ORDINARY"
    ),
    "collection": _classify_by_thresholds(
        "receivable_days", ("< 30", "FAST"), ("> 90", "SLOW"), otherwise="ORDINARY"
    ),
    "capacity": _classify_by_thresholds(
        "reinvestment_rate",
        ("> 1", "EXPANDING"),
        ("< 1", "SHRINKING"),
        otherwise="STEADY",
    ),
    "liquidity": _classify_by_thresholds(
        "cash_ratio", ("> 0.5", "COMFORTABLE"), ("< 0.2", "TIGHT"), otherwise="ORDINARY"
    ),
}
CLASSIFICATION_INPUTS = (
    "altman_z",
    "f_score",
    "beneish_m",
    "cfo_margin",
    "receivable_days",
    "reinvestment_rate",
    "cash_ratio",
)
