"""Strict JSON Lines parsing: one JSON object per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, VariantType

from postsignal.functions.arrays import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_line"


def parse_object(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct of variants. Return null unless the line is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is parsed as the
    first element of an array and accepted only if the second is a sentinel containing the line's hash.
    """
    fields = [StructField(name, VariantType()) for name in field_names]
    schema = ArrayType(StructType([*fields, StructField(_END_SENTINEL, LongType())]))
    line_hash = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["),
        line,
        F.lit(f',{{"{_END_SENTINEL}":'),
        line_hash.cast("string"),
        F.lit("}]"),
    )
    return bind_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS),
        lambda parsed: F.when(
            F.get(parsed, 1)[_END_SENTINEL] == line_hash, F.get(parsed, 0)
        ),
    )


def string_value(field: Column) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def whole_number(field: Column) -> Column:
    """Parse a 64-bit integer from a value such as 12, 12.0 or "12". Return null for anything else."""
    digits = F.regexp_extract(field.cast("string"), r"\A-?[0-9]+\z", 0)
    return digits.try_cast("bigint")
