"""Column names for tags in wide tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate

# Dots would be parsed as struct field access, and catalogs are case-insensitive for ASCII letters.
_REPLACED = "." + ascii_uppercase
_REPLACEMENTS = "_" + ascii_lowercase


def column_name(tagname: str) -> str:
    """Normalize a tag name to a column name, e.g. ``U1.AI101.PV`` to ``u1_ai101_pv``."""
    return tagname.translate(str.maketrans(_REPLACED, _REPLACEMENTS))


def to_column_name(column: str = "tagname") -> Column:
    """Apply the ``column_name`` normalization as a column expression."""
    return translate(column, _REPLACED, _REPLACEMENTS)


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in SQL and ``select``."""
    return "`" + name.replace("`", "``") + "`"
