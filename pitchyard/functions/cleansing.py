"""Cleansing of free-text fields that carry the feed's literal ``null`` token."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token the feed writes for a missing part of an address.
NULL_TOKEN = "null"

# Leading or trailing white space in the Unicode sense (no-break space, tabs,
# ideographic space, ...), not just ASCII spaces.
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"


def clean_null_tokens(value: Column) -> Column:
    """Delete every lower-case ``null`` substring, trim, and map empty to NULL.

    The deletion is one left-to-right pass over the original text, so
    ``nunullll`` becomes ``null`` and ``Annullata`` becomes ``Anata``; ``NULL``
    and ``Null`` survive and inner spaces stay.  Trimming strips Unicode white
    space at both ends.
    """
    stripped = F.regexp_replace(F.replace(value, F.lit(NULL_TOKEN), F.lit("")), _OUTER_WHITESPACE, "")
    return F.when(stripped == F.lit(""), F.lit(None).cast("string")).otherwise(stripped)
