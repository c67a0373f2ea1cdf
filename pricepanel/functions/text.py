"""Text rules for raw price rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing" in delivered CSV text, besides empty text.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]

# The two price types a raw row may carry.
MARKETS = ["Retail", "Wholesale"]

# Divisor that puts each price type on a per-kg (or per-litre) basis:
# wholesale is quoted per quintal (100 kg), retail per kg.
MARKET_DIVISORS = {"Wholesale": 100.0, "Retail": 1.0}

# Anchored shapes checked by the raw contract.
DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

RAW_TEXT_COLUMNS = ["date", "state", "market", "commodity", "price", "unit", "note"]


def is_missing(col: Column | str) -> Column:
    """True when the text is NULL, empty or a missing token; never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin("", *MISSING_TOKENS)


def null_if_missing(col: Column | str) -> Column:
    """NULL when the text is empty or a missing token; otherwise unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin("", *MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_sha256(col: Column | str) -> Column:
    """Is the text a SHA-256 hash of 64 lower-case hex digits?  NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), (F.octet_length(c) == 64) & F.unhex(c).isNotNull() & (F.lower(c) == c))


def parse_day_first(col: Column | str) -> Column:
    """dd-MM-yyyy text to a date; NULL unless it is exactly that shape and a real day.

    The parts are turned round and cast, which is several times faster than a date format.
    """
    c = F.col(col) if isinstance(col, str) else col
    year_first = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))
    return F.when(c.rlike(DATE_PATTERN), year_first.try_cast("date"))


def slug(col: Column | str) -> Column:
    """Lower-case, spaces to underscores, slashes to dashes; other characters kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), " /", "_-")
