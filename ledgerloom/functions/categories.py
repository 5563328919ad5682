"""Conditional expressions based on a row's ``category`` column."""

from collections.abc import Iterable, Mapping

from ledgerloom.functions.sql import literal, is_in


def only_for_categories(categories: Iterable[str], formula: str) -> str:
    """Evaluate ``formula`` for the given categories. It does not apply to others, which get null rather than zero."""
    return f"CASE WHEN {is_in('category', categories)} THEN {formula} END"


def by_category(formulas: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Select the formula for the row's category, falling back to ``otherwise``."""
    branches = " ".join(
        f"WHEN {literal(category)} THEN {formula}"
        for category, formula in formulas.items()
    )
    return f"CASE category {branches} ELSE {otherwise} END" if branches else otherwise
