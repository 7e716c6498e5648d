"""ZIP and price text clean-up.

One producer wraps the house ZIP and price in braces (``{07030}``) and many
ZIPs that start with 0 lost that zero on the way (``7030``).  Both forms must
land in the same group, so every ZIP is unbraced and padded *before* any
grouping or lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text that holds digits in braces, such as "{07030}"; of several, the first counts: "x{12}y{3}" -> "12".
BRACED_DIGITS = r"(?s)^.*?\{(\d+)\}.*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unbrace(c: Column | str) -> Column:
    """Digits of the first ``{digits}`` in the text, else the text unchanged."""
    return F.regexp_replace(_col(c), BRACED_DIGITS, "$1")


def pad_zip(c: Column | str) -> Column:
    """Left-pad with zeros to five characters; longer text is never cut.

    ``lpad`` alone would truncate a six-character value, hence the length.
    """
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(5)), F.lit("0"))


def normalize_zip(c: Column | str) -> Column:
    """Unbrace, then pad: ``7030``, ``07030`` and ``{07030}`` all give ``07030``."""
    return pad_zip(unbrace(c))


def whole_number(c: Column | str) -> Column:
    """Unbraced text as a 64-bit integer when it is only digits, else null."""
    u = unbrace(c)
    return F.when(u.rlike(r"^[0-9]+$"), u.try_cast("bigint"))
