"""Strict parsing of JSON bodies.

``from_json`` accepts single quotes and stops reading after the first value. To validate the whole body,
it is parsed as the first of two array elements, and the second must be a random sentinel that the input
cannot predict. This rejects bodies that are truncated, have trailing content or close the array themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from stockflow.functions.quantities import cell_to_qty

_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

_NON_EMPTY_OBJECT_START_PATTERN = r'\A\s*+\{\s*+"'
_EMPTY_JSON_PATTERN = r"\A\s*+(null|\[\s*+\]|\{\s*+\})?\s*+\z"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _wrap_with_sentinel(
    body: Column, sentinel_json: str, prefix: str = "", suffix: str = ""
) -> Column:
    return concat(lit(f"{prefix}["), body, lit(f",{sentinel_json}]{suffix}"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def is_valid_json(body: Column) -> Column:
    """Check whether the body is exactly one JSON value."""
    return get(
        from_json(
            _wrap_with_sentinel(body, f'"{_SENTINEL}"'),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        ),
        1,
    ).eqNullSafe(_SENTINEL)


def is_empty_json(body: Column) -> Column:
    """Check whether the body is null, blank, JSON null, or an empty array or object."""
    return body.isNull() | body.rlike(_EMPTY_JSON_PATTERN)


def is_non_empty_object(body: Column) -> Column:
    """Check whether the body is a well-formed object with at least one field."""
    return body.rlike(_NON_EMPTY_OBJECT_START_PATTERN) & is_valid_json(body)


def array_elements(body: Column) -> Column:
    """Return the elements of a well-formed array as JSON strings, or null for any other body."""

    def requote_if_string(element: Column, masked_element: Column) -> Column:
        quoted = regexp_extract(to_json(array(element)), r"(?s)\[(.*)\]", 1)
        return when(masked_element == "", quoted).otherwise(element)

    def restore_quotes(elements: Column) -> Column:
        # The parser strips quotes from strings. Re-parsing with all strings emptied identifies the string elements.
        may_have_object_like_string = body.contains('"{') | body.contains('"\\u007')
        only_objects = (
            forall(elements, lambda element: element.startswith("{"))
            & ~may_have_object_like_string
        )
        masked_elements = _parse_array_elements(
            regexp_replace(body, _JSON_STRING_PATTERN, '""')
        )
        return when(only_objects, elements).otherwise(
            zip_with(elements, masked_elements, requote_if_string)
        )

    return _evaluate_once(_parse_array_elements(body), restore_quotes)


def _parse_array_elements(body: Column) -> Column:
    parsed = from_json(
        _wrap_with_sentinel(body, f'["{_SENTINEL}"]'),
        "array<array<string>>",
        _STRICT_JSON_OPTIONS,
    )
    return _evaluate_once(
        parsed, lambda pair: when(get(get(pair, 1), 0) == _SENTINEL, pair[0])
    )


def extract_array_field(body: Column, field: str) -> Column:
    """Extract a field from each element of a well-formed array (null if missing); null for any other body.

    An array of objects is parsed once. Other arrays fall back to parsing each element separately.
    """

    def extract_field(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        fast_path = when(get(get(values, 1), 0)[_SENTINEL], values[0][field])
        fallback = transform(
            array_elements(body),
            lambda element: from_json(element, f"{field} string")[field],
        )
        return when(parsed["misfit"].isNull(), fast_path).otherwise(fallback)

    return _evaluate_once(
        _parse_with_schema(
            body,
            f'[{{"{_SENTINEL}":true}}]',
            f"array<struct<{field}: string, {_SENTINEL}: boolean>>",
        ),
        extract_field,
    )


def parse_non_empty_object(
    body: Column,
    fields: str,
    projection: Callable[[Column], Column] = lambda struct: struct,
) -> Column:
    """Parse a well-formed, non-empty object as a struct of ``fields`` and apply ``projection``; otherwise null.

    A body that matches the schema is parsed once. Other bodies are validated and then parsed field
    by field, so that a single type mismatch does not null out the remaining fields.
    A ``bigint`` field is null unless it holds a whole number.
    """

    def extract_struct(parsed: Column) -> Column:
        value = when(
            get(parsed[_SENTINEL], 1)[_SENTINEL],
            parsed[_SENTINEL][0].dropFields(_SENTINEL),
        )
        lenient_value = try_variant_get(
            try_parse_json(body),
            "$",
            f"struct<{fields.replace(': bigint', ': variant')}>",
        )
        fallback = coalesce(
            _cast_variants_to_integers(
                lenient_value, DataType.fromDDL(f"struct<{fields}>")
            ),
            value,
        )
        return when(parsed["misfit"].isNull(), value).when(
            is_valid_json(body), fallback
        )

    parsed = _parse_with_schema(
        body, f'{{"{_SENTINEL}":true}}', f"struct<{fields}, {_SENTINEL}: boolean>"
    )
    document = when(
        body.rlike(_NON_EMPTY_OBJECT_START_PATTERN),
        _evaluate_once(parsed, extract_struct),
    )
    return _evaluate_once(
        document, lambda struct: when(struct.isNotNull(), projection(struct))
    )


def _parse_with_schema(body: Column, sentinel_json: str, schema: str) -> Column:
    """Parse the body and sentinel inside an object, which the ``misfit`` corrupt-record column requires."""
    envelope = _wrap_with_sentinel(body, sentinel_json, f'{{"{_SENTINEL}":', "}")
    return from_json(
        envelope, f"{_SENTINEL} array<{schema}>, misfit string", _STRICT_JSON_OPTIONS
    )


def _cast_variants_to_integers(value: Column, data_type: DataType) -> Column:
    """Recursively cast variants to integers wherever ``data_type`` declares a ``bigint``, without rounding."""
    if "bigint" not in data_type.simpleString():
        return value
    if isinstance(data_type, LongType):
        return cell_to_qty(to_json(value))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _cast_variants_to_integers(item, data_type.elementType)
        )
    fields = (
        _cast_variants_to_integers(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(value.isNotNull(), F.struct(*fields))
