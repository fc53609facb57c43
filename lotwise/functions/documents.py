"""Parsers for complete JSON and CSV documents stored in a string column."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# The field name is random so that an input document cannot spoof it.
_SENTINEL_FIELD = f"_{uuid.uuid4().hex}"

# Matches up to the next unquoted line break. Possessive quantifiers keep matching linear and
# prevent stack overflows on long fields.
_CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate ``value``.

    Catalyst pushes filters below a projection by inlining its expressions, which would parse a
    document several times. Filters on a generator's output are never pushed below it.
    """
    return F.explode(F.array(value))


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse ``text`` as a struct; null unless it is one complete JSON object matching ``schema``.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of a two-element array. A random sentinel field names the array and marks
    its second element, so input that closes the array early cannot pass validation.
    """
    element_schema = schema.replace(
        "struct<", f"struct<{_SENTINEL_FIELD}: boolean, ", 1
    )
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_FIELD}":['),
            text,
            F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        ),
        f"{_SENTINEL_FIELD} array<{element_schema}>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        pair = parsed[_SENTINEL_FIELD]
        is_valid = (
            parsed["damage"].isNull()
            & (F.size(pair) == 2)
            & F.get(pair, 1)[_SENTINEL_FIELD]
        )
        return F.when(is_valid, F.get(pair, 0).dropFields(_SENTINEL_FIELD))

    return let(envelope, unwrap)


def split_csv_records(text: Column) -> Column:
    """Split a CSV document into an array of records, skipping the header and blank lines."""
    records = F.regexp_extract_all(text, F.lit(_CSV_RECORD), 0)
    return F.filter(records, lambda _, index: index > 0)


def parse_csv_record(record: Column, field_names: Sequence[str]) -> Column:
    """Parse one CSV record into string fields, mapped to ``field_names`` by position.

    The corrupt-record field ``misfit`` holds the raw record if it has too few or too many fields.
    """
    schema = ", ".join(f"`{name}` string" for name in (*field_names, "misfit"))
    return F.from_csv(
        record, schema, {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
    )
