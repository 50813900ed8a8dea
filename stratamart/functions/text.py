"""String expressions for keys, codes and labels.

Only U+0020 counts as a space; tabs and other whitespace are treated as ordinary characters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stratamart.functions import ColumnOrName, as_column

MISSING = "n/a"


def normalize_text_key(text: ColumnOrName) -> Column:
    """Normalize a string key for comparison by uppercasing it and trimming trailing spaces."""
    return F.upper(F.rtrim(text))


def is_string_column(df: DataFrame, column: str) -> bool:
    """Check whether the column has a string type."""
    return isinstance(df.schema[column].dataType, StringType)


def normalize_key(df: DataFrame, column: str) -> Column:
    """Normalize a join or grouping key; non-string columns are returned unchanged."""
    return normalize_text_key(column) if is_string_column(df, column) else F.col(column)


def decode(
    code: ColumnOrName, labels: Mapping[str, str], default: str = MISSING
) -> Column:
    """Map a code to its label, ignoring case and padding; return ``default`` if unmapped."""
    return F.coalesce(_lookup_label(code, labels), F.lit(default))


def resolve_alias(
    name: ColumnOrName, aliases: Mapping[str, str], blank: str = MISSING
) -> Column:
    """Map aliases to canonical names and trim other names; null or blank names become ``blank``."""
    return F.coalesce(
        _lookup_label(name, {**aliases, "": blank}), F.trim(name), F.lit(blank)
    )


def has_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Check whether the untrimmed text starts with ``prefix``, ignoring case."""
    return F.upper(F.substring(text, 1, len(prefix))) == prefix.upper()


def without_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Strip one leading ``prefix`` if present, ignoring case."""
    stripped = F.substr(text, F.lit(len(prefix) + 1))
    return F.when(has_prefix(text, prefix), stripped).otherwise(as_column(text))


def coalesce_labels(*labels: ColumnOrName, missing: str = MISSING) -> Column:
    """Return the first label that is neither null nor ``missing``, defaulting to ``missing``."""
    return F.coalesce(
        *[F.nullif(label, F.lit(missing)) for label in labels], F.lit(missing)
    )


def detect_padding(text: ColumnOrName) -> Column:
    """Classify space padding as 'leading', 'trailing' or 'both'; return null if there is none."""
    leading = as_column(text).startswith(" ")
    trailing = as_column(text).endswith(" ")
    return (
        F.when(leading & trailing, "both")
        .when(leading, "leading")
        .when(trailing, "trailing")
    )


def _lookup_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    entries = [
        F.lit(part) for key, label in labels.items() for part in (key.upper(), label)
    ]
    return F.try_element_at(F.create_map(*entries), F.upper(F.trim(code)))
