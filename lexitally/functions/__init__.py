"""Column expressions shared by the operators; all run inside the JVM."""

from lexitally.functions.text import (
    WHITESPACE_TOKEN,
    LINE_BREAK,
    whitespace_tokens,
    line_tokens,
    tokens_for,
    hash_bucket,
    decode_utf8,
)
from lexitally.functions.ratios import ratio, harmonic_mean, f1_score

__all__ = [
    "WHITESPACE_TOKEN",
    "LINE_BREAK",
    "whitespace_tokens",
    "line_tokens",
    "tokens_for",
    "hash_bucket",
    "decode_utf8",
    "ratio",
    "harmonic_mean",
    "f1_score",
]
