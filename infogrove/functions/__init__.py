"""Column expressions shared by the operators."""

from infogrove.functions.columns import (
    binary_entropy,
    feature_at,
    gain_key,
    go_right,
    normalized_value,
    plogp,
    safe_share,
    split_entropy,
)

__all__ = ["binary_entropy", "feature_at", "gain_key", "go_right", "normalized_value", "plogp",
           "safe_share", "split_entropy"]
