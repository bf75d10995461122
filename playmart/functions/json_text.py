"""Strict JSON parsing: exactly one standards-compliant object, with no leading or trailing content."""

from collections.abc import Callable, Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
    xxhash64,
)

from playmart.schema import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "corrupt",
}

_SENTINEL_FIELD = "_seal"

# Matches the start of a parsed value in which the parser may have reformatted a number.
_MAYBE_REFORMATTED_PATTERN = r'\A(?:[\[{]|0\z|-?[0-9]+\.[0-9]|"-?Infinity")'

# Captures the text before the next number outside a string literal (group 1) and that number (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _sentinel_hash(text: Column) -> Column:
    """Hash the text to get a sentinel value that the text itself cannot forge."""
    return F.hex(xxhash64(text))


def parse_with_sentinel(text: Column, fields: Mapping[str, str] | None) -> Column:
    """Parse JSON as a struct of ``fields``, or as a map if None. See ``is_single_value`` and ``get_parsed_value``.

    ``from_json`` stops after the first value, so it does not detect concatenated records. To catch them, the
    text is wrapped in an array between two sentinels. Only a single complete value parses as
    ``[sentinel, value, sentinel]``; text that closes the array or opens another separates the sentinels.
    """
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), _sentinel_hash(text), lit('"}'))
    envelope = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    item_type = (
        "map<string, string>"
        if fields is None
        else f"struct<{to_ddl({**fields, _SENTINEL_FIELD: 'string'})}>"
    )
    return from_json(
        envelope, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def get_parsed_value(envelope: Column) -> Column:
    return get(envelope["items"], 1)


def is_single_value(text: Column, envelope: Column) -> Column:
    """True if ``parse_with_sentinel`` parsed the text as exactly one object matching the schema. Never null."""
    start_hash, end_hash = (
        get(envelope["items"], index)[_SENTINEL_FIELD] for index in (0, 2)
    )
    intact = (
        envelope["corrupt"].isNull()
        & start_hash.eqNullSafe(_sentinel_hash(text))
        & end_hash.eqNullSafe(start_hash)
    )
    return (
        intact & get_parsed_value(envelope).isNotNull() & (size(envelope["items"]) == 3)
    )


def _parse_single_value(text: Column, fields: Mapping[str, str] | None) -> Column:
    envelope = parse_with_sentinel(text, fields)
    return _evaluate_once(
        envelope,
        lambda parsed: when(is_single_value(text, parsed), get_parsed_value(parsed)),
    )


def extract_raw_fields(text: Column, parsed: Column, names: Collection[str]) -> Column:
    """Return the named string fields of a valid JSON object as an array, preserving number formatting.

    The parser normalizes ``1.50`` to ``1.5`` and ``-0`` to ``0``. Where ``parsed`` shows this may have happened,
    numbers are quoted and prefixed with a marker, and the text is reparsed. All other rows return null.
    """
    marker = concat(lit("#"), _sentinel_hash(text), lit("#"))
    quoted_text = regexp_replace(
        text, _NEXT_NUMBER_PATTERN, concat(lit('$1"'), marker, lit('$2"'))
    )
    reparsed = from_json(
        quoted_text, to_ddl(dict.fromkeys(names, "string")), _STRICT_JSON_OPTIONS
    )
    values = _evaluate_once(
        reparsed, lambda fields: array(*(fields[name] for name in names))
    )
    marker_pattern = concat(lit('"?'), marker, lit('([^"]*)"?'))
    needs_reparse = reduce(
        or_, (parsed[name].rlike(_MAYBE_REFORMATTED_PATTERN) for name in names)
    )
    return when(
        needs_reparse,
        transform(values, lambda value: regexp_replace(value, marker_pattern, "$1")),
    )


def is_blank(text: Column) -> Column:
    return text.rlike(r"\A[ \t\r\n]*\z")


def is_infinite(number: Column) -> Column:
    """True if the number overflowed a double to positive or negative infinity. Never null."""
    return F.abs(number).eqNullSafe(float("inf"))


def parse_string_fields(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse the fields into a struct of strings, ignoring their types. Null unless the text is one JSON object."""
    return _parse_single_value(text, dict.fromkeys(fields, "string"))


def parse_typed_fields(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a JSON object into a typed struct, setting fields with a type mismatch to null."""
    return from_json(text, to_ddl(fields), _STRICT_JSON_OPTIONS)


def object_entries(text: Column) -> Column:
    """Return the top-level ``key``/``value`` pairs as strings. Null unless the text is one JSON object.

    Duplicate keys are deduplicated by keeping the last value, consistent with typed parsing.
    """

    def deduplicate_by_key(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, index: array_position(keys, entry["key"]) == index + 1,
        )
        return when(size(array_distinct(keys)) == size(entries), entries).otherwise(
            deduplicated
        )

    return _evaluate_once(
        reverse(map_entries(_parse_single_value(text, None))), deduplicate_by_key
    )
