"""Tokenizers, split buckets and byte decoding as built-in column expressions.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs in
whole-stage generated code with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whitespace token is a maximal run of characters other than space, tab,
# line feed, carriage return and form feed.  Vertical tab, no-break space and
# zero-width space are token characters, so ``\s`` must not be used here.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# Line ends for the line tokenizer: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of whitespace tokens, case and punctuation kept; NULL text gives []."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WHITESPACE_TOKEN), 0)


def line_tokens(text: Column | str) -> Column:
    """Array of lines, each one untrimmed token; a blank line is the token ''.

    Splitting on the line ends leaves one trailing element after the last line
    end (empty when the text ends with one); that element is kept only when it
    is not empty, so ``'a\\n\\n'`` gives ``['a', '']`` and ``''`` gives ``[]``.
    """
    parts = F.split(F.coalesce(_col(text), F.lit("")), LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == F.lit(""),
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def tokens_for(text: Column | str, tokenizer: str | Column) -> Column:
    """Tokens of ``text`` under a tokenizer name ('whitespace' or 'line').

    ``tokenizer`` may be a column, so one job can score the same documents
    under both tokenizers side by side.
    """
    if isinstance(tokenizer, str):
        if tokenizer == "whitespace":
            return whitespace_tokens(text)
        if tokenizer == "line":
            return line_tokens(text)
        raise ValueError(f"unknown tokenizer {tokenizer!r}; use 'whitespace' or 'line'")
    return F.when(tokenizer == F.lit("line"), line_tokens(text)).otherwise(whitespace_tokens(text))


def hash_bucket(key: Column | str, seed: int | Column, modulus: int = 10000) -> Column:
    """Reproducible bucket of a key: md5 of '<seed>:<key>', first 8 hex digits, mod ``modulus``.

    The bucket depends only on the key and the seed, never on row order or
    partitioning, so the same split comes out of any run on any cluster.
    """
    seed_col = F.lit(str(seed)) if isinstance(seed, int) else _col(seed).cast("string")
    digest = F.md5(F.concat(seed_col, F.lit(":"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(modulus)).cast("long")


def utc_date(at: Column | str) -> Column:
    """UTC date of an instant, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(_col(at), F.current_timezone()))


def week_start(at: Column | str) -> Column:
    """Monday of the UTC week of an instant."""
    return F.to_date(F.date_trunc("week", utc_date(at)))


def hour_start(at: Column | str) -> Column:
    """Start of the UTC hour of an instant, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(at)) / 3600) * 3600)


def decode_utf8(content: Column | str) -> Column:
    """Decode UTF-8 bytes, each ill-formed subsequence becoming one U+FFFD, one leading BOM dropped."""
    text = F.make_valid_utf8(_col(content).cast("string"))
    return F.regexp_replace(text, "^\\uFEFF", "")
