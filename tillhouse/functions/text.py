"""Parsing of free-form order text such as ``red stew(x2), fizz``.

The text is split on commas into trimmed entries, and blank entries are dropped. A trailing ``(xN)``
or ``(XN)`` preceded by other text specifies the entry's quantity; the rest is its name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from tillhouse.functions.columns import ColumnOrName, as_column

# All characters with the Unicode White_Space property. Spark's built-in trim only strips spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

QUANTITY_SUFFIX = r"\([xX]([0-9]{1,9})\)"

_ENTRY_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"
_TRAILING_QUANTITY_PATTERN = rf"(?!\A){QUANTITY_SUFFIX}\z"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or whitespace-only."""
    return as_column(text).isNull() | (trim(text) == "")


def item_key(name: ColumnOrName) -> Column:
    """Normalise a dish name for comparison by trimming and lowercasing it."""
    return lower(trim(name))


def split_entries(text: ColumnOrName) -> Column:
    """Split order text into an array of entries. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_ENTRY_PATTERN), 0)


def count_entries(text: ColumnOrName) -> Column:
    """Count the entries in order text, ignoring their quantities."""
    return size(split_entries(text))


def entry_name(entry: Column) -> Column:
    """Strip the quantity suffix from an entry, preserving case."""
    name = trim(regexp_replace(entry, _TRAILING_QUANTITY_PATTERN, ""))
    return when(entry.endswith(")"), name).otherwise(entry)


def entry_quantity(entry: Column) -> Column:
    """Extract an entry's quantity, defaulting to 1. An explicit quantity may be 0."""
    quantity = regexp_extract(entry, _TRAILING_QUANTITY_PATTERN, 1).try_cast("int")
    return coalesce(when(entry.endswith(")"), quantity), lit(1))
