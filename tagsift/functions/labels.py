"""Column functions that turn raw moderator tags into integer labels.

Exports deliver the tag as free text ("1", " 1 ", "+1", "1.0", "0.", "yes",
"N/A", ...).  The cast reproduces the lenient string-to-int cast that the
classification jobs have always relied on: surrounding spaces are ignored, a
plain decimal is truncated toward zero and anything else (or a value outside
the int range) becomes null.  It is written with built-in expressions only, so
it stays inside whole-stage code generation and never depends on the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits and an optional decimal point, with at least
# one digit somewhere ("1", "+1", "1.", ".5", "-0.0").
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# The two classes a training row may carry: 0 (not bullying), 1 (bullying).
CLASSES = (0, 1)


def cast_label(tagging: Column | str) -> Column:
    """Integer label for a raw tag, or null when the tag is not a plain decimal.

    The value is truncated toward zero (``"1.9"`` -> 1, ``".5"`` -> 0) and is
    null when it does not fit an int (``"99999999999"``).
    """
    raw = F.col(tagging) if isinstance(tagging, str) else tagging
    trimmed = F.trim(raw)
    sign = F.regexp_extract(trimmed, r"^([+-]?)", 1)
    digits = F.regexp_extract(trimmed, r"^[+-]?([0-9]*)", 1)
    integral = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), integral.try_cast("int")).cast("int")


def is_trainable(text: Column | str, label: Column | str) -> Column:
    """True when a row has text and a label of 0 or 1."""
    text_c = F.col(text) if isinstance(text, str) else text
    label_c = F.col(label) if isinstance(label, str) else label
    # The null check stays a plain conjunct so it can reach the Parquet scan.
    return text_c.isNotNull() & F.coalesce(label_c.isin(*CLASSES), F.lit(False))


def invalid_reason(text: Column | str, label: Column | str) -> Column:
    """Why a row cannot train a model: "no_text", "bad_label", or null when valid."""
    text_c = F.col(text) if isinstance(text, str) else text
    label_c = F.col(label) if isinstance(label, str) else label
    return (
        F.when(text_c.isNull(), F.lit("no_text"))
        .when(~F.coalesce(label_c.isin(*CLASSES), F.lit(False)), F.lit("bad_label"))
        .otherwise(F.lit(None).cast("string"))
    )
