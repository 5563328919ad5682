"""Token alignment between two tokenizers over the same texts, as needed for cross-tokenizer distillation."""

from ledgerloom.llm.alignment.corpus import (
    align_tokens,
    count_pairs,
    describe_alignment,
)

__all__ = ["align_tokens", "count_pairs", "describe_alignment"]
