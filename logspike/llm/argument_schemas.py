"""Validate JSON values against JSON Schemas using Spark's built-in variant functions."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    exists,
    get,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    schema_of_variant,
    to_json,
    transform,
    try_element_at,
    when,
)

Schema = Mapping[str, Any]

# Maps each JSON type to a regex matching the start of its schema_of_variant type name.
_VARIANT_TYPE_PATTERNS = {
    "array": "ARRAY",
    "boolean": "BOOLEAN",
    "integer": "BIGINT|DECIMAL|DOUBLE",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "object": "OBJECT",
    "string": "STRING",
}
_VALIDATION_KEYWORDS = {
    "additionalProperties",
    "enum",
    "items",
    "maxItems",
    "maxLength",
    "maximum",
    "minItems",
    "minLength",
    "minimum",
    "pattern",
    "properties",
    "required",
    "type",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}


def find_schema_violation(value: Column, schema: Schema, path: str = "$") -> Column:
    """The place and keyword of the first rule that a variant breaks, such as ``$.limit: maximum``.

    Null if it breaks none, or is absent. A keyword that is not checked here is refused.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    members = when(
        _matches_type(value, "object"), value.try_cast("map<string, variant>")
    )
    items = when(_matches_type(value, "array"), value.try_cast("array<variant>"))
    violations = [
        when(is_violated, f"{path}: {keyword}")
        for keyword, is_violated in _keyword_checks(value, members, items, schema)
    ]
    properties = schema.get("properties", {})
    for name, subschema in properties.items():
        violations.append(
            find_schema_violation(
                try_element_at(members, lit(name)), subschema, f"{path}.{name}"
            )
        )
    if isinstance(schema.get("additionalProperties"), Mapping):
        additional_values = map_values(
            map_filter(members, lambda name, _: ~name.isin(list(properties)))
        )
        violations.append(
            _first_violation(
                additional_values, schema["additionalProperties"], f"{path}.*"
            )
        )
    if "items" in schema:
        violations.append(_first_violation(items, schema["items"], f"{path}[*]"))
    return when(value.isNotNull(), coalesce(*violations, lit(None).cast("string")))


def _keyword_checks(
    value: Column, members: Column, items: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, is_violated)`` pairs. The flag is null if the keyword is for another type."""
    text = when(_matches_type(value, "string"), value.try_cast("string"))
    number = when(_matches_type(value, "number"), value.try_cast("double"))
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~array_contains(
            array(*(_matches_type(value, json_type) for json_type in allowed_types)),
            True,
        )
    if "enum" in schema:
        allowed_values = [
            to_json(parse_json(lit(json.dumps(enum_value))))
            for enum_value in schema["enum"]
        ]
        yield "enum", ~to_json(value).isin(allowed_values)
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    for actual, min_keyword, max_keyword in (
        (number, "minimum", "maximum"),
        (length(text), "minLength", "maxLength"),
        (array_size(items), "minItems", "maxItems"),
    ):
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]
    for name in schema.get("required", ()):
        yield f"required {name}", ~map_contains_key(members, name)
    if schema.get("additionalProperties") is False:
        allowed_names = list(schema.get("properties", ()))
        yield "additionalProperties", exists(
            map_keys(members), lambda name: ~name.isin(allowed_names)
        )


def _first_violation(values: Column, schema: Schema, path: str) -> Column:
    violations = transform(
        values, lambda value: find_schema_violation(value, schema, path)
    )
    return get(array_compact(violations), 0)


def _matches_type(value: Column, json_type: str) -> Column:
    matches = schema_of_variant(value).rlike(
        f"^(?:{_VARIANT_TYPE_PATTERNS[json_type]})"
    )
    return (
        matches & (value.try_cast("double") % 1 == 0)
        if json_type == "integer"
        else matches
    )
