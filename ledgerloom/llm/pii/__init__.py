"""PII detection using validated regex patterns, plus a skip-chain conditional random field for free-form PII."""

from ledgerloom.llm.pii.detect import bootstrap_tagger, find_personal_data, fit_tagger

__all__ = ["bootstrap_tagger", "find_personal_data", "fit_tagger"]
