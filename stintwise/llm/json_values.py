"""Column expressions for JSON: strict parsing, canonicalisation, and JSON Schema validation."""

import json
from collections.abc import Callable, Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    concat,
    flatten,
    format_string,
    length,
    lit,
    map_keys,
    rint,
    schema_of_variant,
    sha2,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

# Annotation-only keywords and supported validation keywords. Any other keyword is rejected rather than ignored.
_ANNOTATION_KEYWORDS = set(
    "$comment $defs $schema default definitions deprecated description discriminator examples format readOnly title "
    "writeOnly".split()
)
_LIMIT_CHECKS = {
    "minimum": ("number", lambda number, limit: number < limit),
    "maximum": ("number", lambda number, limit: number > limit),
    "exclusiveMinimum": ("number", lambda number, limit: number <= limit),
    "exclusiveMaximum": ("number", lambda number, limit: number >= limit),
    "multipleOf": (
        "number",
        lambda number, divisor: F.abs(number / divisor - rint(number / divisor)) > 1e-9,
    ),
    "minLength": ("string", lambda text, limit: length(text) < limit),
    "maxLength": ("string", lambda text, limit: length(text) > limit),
    "pattern": ("string", lambda text, pattern: ~text.rlike(pattern)),
    "minItems": ("array", lambda items, limit: size(items) < limit),
    "maxItems": ("array", lambda items, limit: size(items) > limit),
    "uniqueItems": (
        "array",
        lambda items, unique: lit(unique) & (_count_distinct(items) < size(items)),
    ),
    "minProperties": ("object", lambda fields, limit: size(fields) < limit),
    "maxProperties": ("object", lambda fields, limit: size(fields) > limit),
}
_SUBSCHEMA_KEYWORDS = {"additionalProperties", "items", "not"}
_SUBSCHEMA_LIST_KEYWORDS = {"allOf", "anyOf", "oneOf", "prefixItems"}
_SUPPORTED_KEYWORDS = {
    "$ref",
    "type",
    "enum",
    "const",
    "properties",
    "required",
    *_SUBSCHEMA_KEYWORDS,
    *_SUBSCHEMA_LIST_KEYWORDS,
    *_LIMIT_CHECKS,
}
# Maps each JSON type to its `schema_of_variant` prefix pattern and the SQL type it is cast to.
_TYPES = {
    "null": ("VOID", "string"),
    "boolean": ("BOOLEAN", "boolean"),
    "number": ("BIGINT|DECIMAL|DOUBLE", "double"),
    "string": ("STRING", "string"),
    "array": ("ARRAY", "array<variant>"),
    "object": ("OBJECT", "map<string, variant>"),
}


def parse_json(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one JSON value with no duplicate keys."""
    # The parser ignores trailing content. Detect it by wrapping the text in an array that ends with a sentinel.
    sentinel = sha2(text, 256)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return when(
        try_variant_get(wrapped, "$[1]", "string") == sentinel, try_parse_json(text)
    )


def canonical_json(**fields: Column) -> Column:
    """Serialise string or variant `fields` as a canonical JSON object, omitting null fields.

    Keys are sorted recursively, with no extra whitespace, minimal escaping and no trailing zeros in decimals.
    """
    return to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )


def schema_violations(value: Column, schema: Mapping | bool) -> Column:
    """Validate the variant `value` against `schema`, returning an array of `<path>: <keyword>` violations.

    A SQL null has no violations. Raises `ValueError` for an unsupported keyword, or for a `$ref` that
    is recursive or points outside `schema`.
    """
    return _collect_violations(value, _expand_refs(schema, schema, ("#",)), lit("$"))


def _expand_refs(
    schema: Mapping | bool, root: Mapping, ref_stack: tuple[str, ...]
) -> Mapping | bool:
    """Return `schema` with each `$ref` target inlined into `allOf`. `ref_stack` tracks references to detect cycles."""
    if isinstance(schema, bool):
        return schema
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}"
        )
    expanded = dict(schema)
    for keyword, value in schema.items():
        if keyword in _SUBSCHEMA_KEYWORDS:
            expanded[keyword] = _expand_refs(value, root, ref_stack)
        elif keyword in _SUBSCHEMA_LIST_KEYWORDS:
            expanded[keyword] = [
                _expand_refs(subschema, root, ref_stack) for subschema in value
            ]
        elif keyword == "properties":
            expanded[keyword] = {
                name: _expand_refs(subschema, root, ref_stack)
                for name, subschema in value.items()
            }
    if (reference := expanded.pop("$ref", None)) is not None:
        if reference in ref_stack:
            raise ValueError(f"the $ref {reference} is recursive")
        target = _expand_refs(
            _resolve_ref(reference, root), root, (*ref_stack, reference)
        )
        expanded["allOf"] = [*expanded.get("allOf", []), target]
    return expanded


def _resolve_ref(reference: str, root: Mapping) -> Mapping | bool:
    target = {"#": root}
    for part in unquote(reference).split("/"):
        try:
            target = target[
                (
                    int(part)
                    if isinstance(target, list)
                    else part.replace("~1", "/").replace("~0", "~")
                )
            ]
        except (LookupError, TypeError, ValueError):
            raise ValueError(
                f"the $ref {reference} points outside the schema"
            ) from None
    return target


def _collect_violations(value: Column, schema: Mapping | bool, path: Column) -> Column:
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    direct_violations = array(
        *(
            when(failed, concat(path, lit(f": {keyword}")))
            for keyword, failed in _keyword_checks(value, schema)
        )
    )
    violations = [
        direct_violations.cast("array<string>"),
        *_nested_violations(value, schema, path),
    ]
    return array_compact(flatten(array_compact(array(*violations))))


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~array_max(
            array(*(_is_json_type(value, json_type) for json_type in json_types))
        )
    for keyword in sorted({"const", "enum"} & set(schema)):
        allowed_values = schema["enum"] if keyword == "enum" else [schema["const"]]
        yield keyword, ~to_json(value).isin(
            [to_json(F.parse_json(lit(json.dumps(x)))) for x in allowed_values]
        )
    if "anyOf" in schema:
        yield "anyOf", _count_matching_schemas(value, schema["anyOf"]) == 0
    if "oneOf" in schema:
        yield "oneOf", _count_matching_schemas(value, schema["oneOf"]) != 1
    if "not" in schema:
        yield "not", _count_matching_schemas(value, [schema["not"]]) == 1
    for keyword, (json_type, violates) in _LIMIT_CHECKS.items():
        if keyword in schema:
            yield keyword, _is_json_type(value, json_type) & violates(
                _cast_to_json_type(value, json_type), schema[keyword]
            )


def _nested_violations(
    value: Column, schema: Mapping, path: Column
) -> Iterator[Column]:
    fields = _cast_to_json_type(value, "object")
    properties = schema.get("properties", {})

    def field_path(name: Column) -> Column:
        return concat(path, lit("."), name)

    def flat_map(names: Column, func: Callable[[Column], Column]) -> Column:
        return flatten(transform(names, func))

    for subschema in schema.get("allOf", []):
        yield _collect_violations(value, subschema, path)
    if required := schema.get("required"):
        missing_keys = array_except(lit(list(required)), map_keys(fields))
        yield flat_map(
            missing_keys,
            lambda name: array(concat(field_path(name), lit(": required"))),
        )
    for name, subschema in properties.items():
        yield _collect_violations(
            try_element_at(fields, lit(name)), subschema, field_path(lit(name))
        )
    extra_keys = array_except(
        map_keys(fields), lit(list(properties)).cast("array<string>")
    )
    if (additional_schema := schema.get("additionalProperties", True)) is False:
        yield flat_map(
            extra_keys,
            lambda name: array(concat(field_path(name), lit(": additionalProperties"))),
        )
    elif additional_schema is not True:
        yield flat_map(
            extra_keys,
            lambda name: _collect_violations(
                try_element_at(fields, name), additional_schema, field_path(name)
            ),
        )
    if "items" in schema or "prefixItems" in schema:

        def validate_item(item: Column, index: Column) -> Column:
            item_path = format_string("%s[%d]", path, index)
            violations = _collect_violations(item, schema.get("items", True), item_path)
            for position, subschema in enumerate(schema.get("prefixItems", [])):
                violations = when(
                    index == position, _collect_violations(item, subschema, item_path)
                ).otherwise(violations)
            return violations

        yield flatten(transform(_cast_to_json_type(value, "array"), validate_item))


def _count_matching_schemas(value: Column, schemas: list) -> Column:
    """Count the `schemas` that `value` satisfies, or return null if the value is missing."""
    match_flags = (
        (size(_collect_violations(value, schema, lit(""))) == 0).cast("int")
        for schema in schemas
    )
    return when(value.isNotNull(), sum(match_flags, lit(0)))


def _count_distinct(items: Column) -> Column:
    return size(array_distinct(transform(items, lambda item: to_json(item))))


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_json_type(value, "number") & (
            _cast_to_json_type(value, "number") % 1 == 0
        )
    return schema_of_variant(value).rlike(f"^(?:{_TYPES[json_type][0]})")


def _cast_to_json_type(value: Column, json_type: str) -> Column:
    return value.try_cast(_TYPES[json_type][1])
