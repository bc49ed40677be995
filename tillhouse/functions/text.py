"""Text normalisation for matching."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)


def normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII letters unchanged."""
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(column: str) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(column, "[^0-9]", "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return nullif(names, lit(""))
