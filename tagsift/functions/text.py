"""Column functions for turning comment text into tokens.

The tokenizer matches Spark ML's ``Tokenizer``: lower-case the text
and split it at every single ASCII white-space character (space, tab, line
feed, carriage return, vertical tab, form feed).  Punctuation stays attached,
empty tokens between separators and at the start are kept, and trailing empty
tokens are dropped, so ``""`` gives ``[""]`` but ``"   "`` gives ``[]``.
No-break and zero-width spaces do not split.

Everything is built from JVM-side SQL functions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate tokens, and the same as a
# Java regex character class: space, \t, \n, \x0B (vertical tab), \f, \r.
SEPARATORS = " \t\n\x0b\f\r"
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """``array<string>`` of lower-cased tokens; null text gives null."""
    lowered = F.lower(_col(text))
    # Dropping trailing separators first reproduces "trailing empties dropped".
    stripped = F.rtrim(lowered, F.lit(SEPARATORS))
    only_whitespace = (F.length(lowered) > 0) & (F.length(stripped) == 0)
    return F.when(only_whitespace, F.array().cast("array<string>")).otherwise(
        F.split(stripped, ASCII_WHITESPACE, -1)
    )


def token_count(tokens: Column | str) -> Column:
    """Number of tokens, empty tokens included."""
    return F.size(_col(tokens))
