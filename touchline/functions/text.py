"""Text cleaning and normalization functions."""

import json
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    from_json,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

# Missing-value placeholders found in exports from spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
UNKNOWN = "unknown"


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal of any length, avoiding the per-element JVM call of `lit`."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def sql_string_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, escaping `$` to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def has_value(text: Column) -> Column:
    """Return whether `text` is neither null nor an exact match for one of `MISSING_TOKENS`."""
    return text.isNotNull() & ~text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace `MISSING_TOKENS` with null. Padded tokens, such as ' N/A ', are left unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` leaves tabs and no-break spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_label(text: Column | str) -> Column:
    """Lowercase and trim a manually entered label, returning null if it is blank."""
    return nullif(lower(trim(text)), lit(""))


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with 'unknown' so that those rows form an explicit group."""
    return coalesce(text, lit(UNKNOWN))


def normalize_group_label(text: Column | str) -> Column:
    """Lowercase and trim a grouping label, mapping null and blank values to 'unknown'."""
    return coalesce_unknown(normalize_label(text))


def normalize_name(name: Column | str) -> Column:
    """Remove accents from a name, then lowercase and trim it."""

    @arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return trim(lower(regexp_replace(decompose(name), r"\p{M}", "")))
