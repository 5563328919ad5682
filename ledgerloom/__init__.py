"""Company fundamentals on Spark: from raw filings and quotes to indicators, valuation and audits."""

from ledgerloom.rules import Rules, SettingsError, TextRule
from ledgerloom.settings import QualityLimits, Settings

__all__ = ["QualityLimits", "Rules", "Settings", "SettingsError", "TextRule"]
__version__ = "0.1.0"
