"""Strict parsing of flat JSON objects with built-in expressions.

``from_json`` is too permissive to enforce a typed schema: it ignores content after the first value, treats
``12`` and ``"12"`` the same, and does not distinguish null fields from missing ones. Typed parsing is
therefore used only when a regex rules out these cases, which covers nearly all records. The rest are parsed
as variants, which preserve the original JSON types but are several times slower.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_damage')"

# Approximate value regex for each field type. The JSON parser does the full validation.
_VALUE_PATTERNS = {
    "string": r'"[^"\\]*+(?:\\.[^"\\]*+)*+"',
    "int": r"-?\d++",
    "long": r"-?\d++",
    "double": r"-?\d[-+.\deE]*+",
}

# SQL predicate on the result of ``schema_of_variant`` for each field type.
_VARIANT_TYPES = {
    "string": "= 'STRING'",
    "int": "= 'BIGINT'",
    "long": "= 'BIGINT'",
    "double": "RLIKE '^(DECIMAL|BIGINT|DOUBLE)'",
}


def parse_json_object(column: str, fields: Mapping[str, str]) -> Column:
    """Parse a JSON string column and validate it against ``fields``, a mapping of names to types.

    Return null unless the input is exactly one well-formed object. Otherwise return a struct with two fields:

    - ``typed`` holds each value that matches its declared type, and null for invalid fields.
    - ``faults`` lists the invalid fields in order, each with its ``field_name`` and ``violation``:
      ``missing_field``, ``null_field`` or ``type_mismatch``.

    Extra fields are ignored. For duplicate keys, the last value is used.
    """
    return coalesce(
        _parse_fast_path(column, fields), _parse_with_variants(column, fields)
    )


def _flat_object_pattern(fields: Mapping[str, str]) -> str:
    """Build a regex for a single flat object in which any of ``fields`` that are present have their declared types."""

    def build_key_pattern(data_type: str | None = None) -> str:
        return "|".join(
            re.escape(name) for name in fields if data_type in (None, fields[name])
        )

    members = [
        f'(?:{build_key_pattern(data_type)})": ?{_VALUE_PATTERNS[data_type]}'
        for data_type in dict.fromkeys(fields.values())
    ]
    members.append(
        rf'(?!(?:{build_key_pattern()})")\w++": ?(?:{_VALUE_PATTERNS["string"]}|[-+.\w]++)'
    )
    return rf'\A\{{(?:"(?:{"|".join(members)})(?:, ?)?)*+\}}\z'


def _parse_fast_path(column: str, fields: Mapping[str, str]) -> Column:
    """Parse with a typed schema, returning null unless the input is a simple flat object with all fields valid."""
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    values = [f"parsed.`{name}`" for name in fields]
    flat_json = (
        f"IF(`{column}` RLIKE r'{_flat_object_pattern(fields)}', `{column}`, NULL)"
    )
    return expr(f"""transform(
            array(from_json({flat_json}, '{schema}, _damage string', {_STRICT_JSON_OPTIONS})),
            parsed -> IF(
                parsed._damage IS NULL AND {" AND ".join(f"{value} IS NOT NULL" for value in values)},
                struct(struct({", ".join(values)}) AS typed, array() AS faults),
                NULL))[0]""")


def _parse_as_array_sql(json_expr: str, fields_ddl: str = "") -> str:
    """Build SQL that parses JSON into the middle element of an array; null unless the input is exactly one object.

    ``fields_ddl`` declares the fields to extract. The input is parsed between two sentinels containing its own
    hash, which it cannot forge. Both sentinels keep their positions only if the input is one complete value.
    """
    digest = f"string(xxhash64({json_expr}))"
    sentinel = f"""'{{"_seal": "', {digest}, '"}}'"""
    wrapped_json = f"""concat('{{"items": [', {sentinel}, ',', {json_expr}, ',', {sentinel}, ']}}')"""
    schema = f"items array<struct<{fields_ddl}_seal: string>>, _damage string"
    return f"""get(filter(
        array(from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS})),
        list -> list._damage IS NULL AND list.items._seal[0] = {digest} AND size(list.items) = 3
            AND get(list.items._seal, 2) = {digest} AND get(list.items, 1) IS NOT NULL).items, 0)"""


def _strip_nested_sql(json_expr: str) -> str:
    """Build SQL that empties the nested objects and arrays of a well-formed JSON object."""
    tokens = rf"""regexp_extract_all({json_expr}, r'{_VALUE_PATTERNS["string"]}|[\[\]{{}}]|[^"\[\]{{}}]++', 0)"""
    depth = "so_far.depth + CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
    stripped_json = f"IF(least(so_far.depth, {depth}) <= 1, concat(so_far.kept, token), so_far.kept)"
    return f"""aggregate(
        {tokens},
        named_struct('depth', 0, 'kept', ''),
        (so_far, token) -> named_struct('depth', {depth}, 'kept', {stripped_json})).kept"""


def _parse_with_variants(column: str, fields: Mapping[str, str]) -> Column:
    """Parse fields as variants (slow path). Variants cannot hold duplicate keys, so nested objects are emptied first."""
    json_expr = f"`{column}`"
    maybe_nested = f"locate('{{', {json_expr}, instr({json_expr}, '{{') + 1) > 0"
    flat_json = f"CASE WHEN NOT {maybe_nested} THEN {json_expr} WHEN {_parse_as_array_sql(json_expr)} IS NOT NULL THEN {_strip_nested_sql(json_expr)} END"
    fields_ddl = "".join(f"`{name}`: variant, " for name in fields)
    values = ", ".join(
        f"{_cast_field_sql(name, data_type)} AS `{name}`"
        for name, data_type in fields.items()
    )
    violations = ", ".join(
        _field_violation_sql(name, data_type) for name, data_type in fields.items()
    )
    return expr(
        f"""get(transform(
            array_compact(transform(array({flat_json}), flat -> {_parse_as_array_sql("flat", fields_ddl)})),
            items -> struct(
                struct({values}) AS typed,
                filter(array({violations}), finding -> finding.violation IS NOT NULL) AS faults)), 0)"""
    )


def _cast_field_sql(name: str, data_type: str) -> str:
    variant_expr = f"items[1].`{name}`"
    return f"IF(schema_of_variant({variant_expr}) {_VARIANT_TYPES[data_type]}, try_cast({variant_expr} AS {data_type}), NULL)"


def _field_violation_sql(name: str, data_type: str) -> str:
    variant_expr = f"items[1].`{name}`"
    return f"""struct('{name}' AS field_name, CASE
        WHEN {variant_expr} IS NULL THEN 'missing_field'
        WHEN is_variant_null({variant_expr}) THEN 'null_field'
        WHEN {_cast_field_sql(name, data_type)} IS NULL THEN 'type_mismatch' END AS violation)"""
