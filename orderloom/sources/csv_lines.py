"""Strict parsing of CSV lines against an explicit schema.

Spark's CSV parser is too lenient for monetary values: it reads ``28,50`` as 2850, ``29.997`` as 30
and accepts unclosed quotes. It is therefore used only as a fast path for lines that a single regex
proves valid, which is nearly all of them. The rest are split and validated field by field.

Empty fields become null, and whitespace is not trimmed. Lines are parsed independently, so a file
of any size can be split across tasks, and the same code handles batch and streaming input.

The input must have the columns ``line_no`` and ``line_text``; any others pass through.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from orderloom.schemas import ORDER, SchemaError

# An RFC 4180 field: either quoted with inner quotes doubled, or free of quotes and commas.
# Possessive quantifiers prevent a stack overflow on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# The same pattern excluding NUL characters, which Spark's parser sometimes drops.
_VALID_TEXT_PATTERN = r'(?:"(?:[^"\x00]++|"")*+"|[^",\x00]*+)'


class _TypePatterns(NamedTuple):
    """Regexes for a type's valid formats (``allowed``) and a known in-range subset (``sure``)."""

    allowed: str
    sure: str


def is_skipped() -> Column:
    """Return a predicate that matches the header and empty lines."""
    return (F.col("line_no") == 1) | (F.col("line_text") == "")


def parse_valid_rows(lines: DataFrame, schema: StructType = ORDER) -> DataFrame:
    """Return the valid lines, with typed columns replacing the raw text."""
    parsed = parse_lines(lines.where(~is_skipped()), schema)
    return parsed.where("reason IS NULL").drop("line_text", "reason")


def find_invalid_lines(lines: DataFrame, schema: StructType = ORDER) -> DataFrame:
    """Return the invalid lines unchanged, with a rejection ``reason``.

    The reason is ``structure`` for malformed quoting or a wrong field count, and otherwise the
    name of the first invalid field.
    """
    candidates = lines.where(~is_skipped() & ~_passes_fast_validation(schema))
    return (
        parse_lines(candidates, schema).where("reason IS NOT NULL").drop(*schema.names)
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse all lines into typed columns and add a ``reason`` that is null for valid lines."""
    line = F.col("line_text")
    is_fast_path = F.col("_is_sure")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = _matches(line, ",".join([_FIELD_PATTERN] * len(schema)))
    reason = F.when(is_fast_path, None).when(~is_well_formed, "structure")
    typed_columns = {}
    for index, field in enumerate(schema):
        text = _field_text(index)
        value = text.try_cast(field.dataType)
        typed_columns[field.name] = F.when(
            is_fast_path, F.col("_row")[field.name]
        ).otherwise(value)
        if patterns := _form(field):
            is_valid = _matches(text, patterns.allowed) & value.isNotNull()
            reason = reason.when(text.isNotNull() & ~is_valid, field.name)
    return (
        lines.withColumn("_is_sure", _passes_fast_validation(schema))
        .withColumn("_fields", F.when(~is_fast_path, fields))
        # The generator blocks pushdown, which would expand a reason filter to one match per field.
        .withColumn("reason", F.explode_outer(F.array(reason)))
        .withColumn(
            "_row",
            F.when(is_fast_path, F.from_csv(line, schema.toDDL(), {"escape": '"'})),
        )
        .withColumns(typed_columns)
        .drop("_is_sure", "_fields", "_row")
    )


def _field_text(index: int) -> Column:
    """Return the unquoted field at ``index``, or null if it is empty."""
    field = F.get("_fields", index)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _passes_fast_validation(schema: StructType) -> Column:
    """Return a single regex check that accepts nearly all valid lines and no invalid ones."""
    type_patterns = map(_form, schema)
    field_patterns = (
        f'(?:{p.sure}|"(?:{p.sure})?"|)' if p else _VALID_TEXT_PATTERN
        for p in type_patterns
    )
    return _matches(F.col("line_text"), ",".join(field_patterns))


def _form(field: StructField) -> _TypePatterns | None:
    """Return the patterns for a field's type, or None for strings, which have no fixed format."""
    match field.dataType:
        case StringType():
            return None
        case IntegerType():
            return _TypePatterns(r"-?\d+", r"-?\d{1,9}")
        case LongType():
            return _TypePatterns(r"-?\d+", r"-?\d{1,18}")
        case DecimalType(precision=precision, scale=scale) if precision > scale:
            decimals = rf"(?:\.\d{{1,{scale}}})?" if scale else ""
            return _TypePatterns(
                rf"-?\d+{decimals}", rf"-?\d{{1,{precision - scale}}}{decimals}"
            )
        case DoubleType():
            return _TypePatterns(r"-?\d+(?:\.\d+)?", r"-?\d+(?:\.\d+)?")
        case DateType():
            year = r"(?!0000)\d{4}"
            month_day = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
            excluded_days = r"02-29|02-3|(?:04|06|09|11)-31"
            return _TypePatterns(
                rf"{year}-\d\d-\d\d", rf"{year}-(?!{excluded_days}){month_day}"
            )
        case other:
            raise SchemaError(
                f"{field.name}: cannot read {other.simpleString()} from CSV"
            )
