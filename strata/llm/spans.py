"""Words of a text as built-in column expressions: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = WORD + r"[\x20\x09-\x0D]*"


def word_count(text: str) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def spaced_words(text: str) -> Column:
    """The words in order, each with the white space after it, so joined runs read as in the text."""
    return F.regexp_extract_all(F.col(text), F.lit(WORD_AND_SPACE), F.lit(0))
