"""JSON parsing that enforces strict syntax but tolerates schema mismatches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StructField,
    StructType,
)

from gridflow.functions.evaluation import ColumnOrName, as_column, let
from gridflow.functions.numbers import parse_decimal
from gridflow.schemas import DOUBLE, STRING, to_string_schema, record

_END_SENTINEL = "gridflow_frame_7c1e52d9"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_NON_FINITE = ("NaN", "Infinity", "-Infinity")
# From the previous match, skip quoted strings and characters that cannot start a non-finite literal, then capture one.
_BARE_NON_FINITE = rf"""\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!I))*+)({"|".join(_NON_FINITE)})(?=\s*[,\]}}])"""


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a string containing exactly one JSON object, returning null for any other input.

    Leaf fields in ``schema`` must be strings or doubles. Doubles accept JSON numbers, decimal strings, and quoted or
    unquoted NaN, Infinity or -Infinity. A value that does not match its declared type becomes null without affecting
    its siblings. The fast path accepts only JSON numbers; other documents fall back to slower per-field parsing.
    """
    text = _quote_non_finite(as_column(text))
    fallback = let(
        _parse_strict(text, to_string_schema(schema)),
        lambda fields: _parse_fields(fields, schema, text),
    )
    return coalesce(_parse_strict(text, schema), fallback)


def _quote_non_finite(text: Column) -> Column:
    """Quote bare non-finite literals. Spark's ``allowNonNumericNumbers`` would also accept forms such as ``+INF``."""
    has_non_finite = text.contains("NaN") | text.contains("Infinity")
    return when(
        has_non_finite, regexp_replace(text, _BARE_NON_FINITE, '$1"$2"')
    ).otherwise(text)


def object_keys(text: ColumnOrName) -> Column:
    """Return the keys of a JSON object. Unlike ``json_object_keys``, this handles unquoted NaN."""
    return map_keys(from_json(text, MapType(STRING, STRING)))


def _parse_strict(text: Column, schema: StructType) -> Column:
    """Parse the entire document, returning null if any part is invalid.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array and followed by a sentinel, which must parse as the second and last element.
    """
    element_schema = StructType(
        [*schema.fields, StructField(_END_SENTINEL, BooleanType())]
    )
    wrapper_schema = record(
        **{_END_SENTINEL: ArrayType(element_schema)}, unparsed=STRING
    )
    wrapped_json = concat(
        lit(f'{{"{_END_SENTINEL}":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_END_SENTINEL]
        document = get(values, 0)
        is_valid = (
            parsed["unparsed"].isNull()
            & (array_size(values) == 2)
            & get(values, 1)[_END_SENTINEL]
        )
        return when(
            is_valid & document.isNotNull(),
            struct(*(document[name].alias(name) for name in schema.names)),
        )

    return let(from_json(wrapped_json, wrapper_schema, _JSON_OPTIONS), unwrap)


def _parse_fields(fields: Column, schema: StructType, source_json: Column) -> Column:
    def parse_field(field: StructField) -> Column:
        text = fields[field.name]
        value = _parse_value(fields[field.name], field.dataType)
        if field.dataType != DOUBLE:
            return value
        # Read as a string, a number that overflows a double becomes a quoted literal. Reparse the source to detect it.
        numeric_value = from_json(source_json, StructType([field]), _JSON_OPTIONS)[
            field.name
        ]
        return when(text.startswith('"'), numeric_value).otherwise(value)

    return when(
        fields.isNotNull(),
        struct(*(parse_field(field).alias(field.name) for field in schema)),
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = from_json(text, to_string_schema(data_type))
        return when(
            text.startswith("{"),
            let(fields, lambda parsed: _parse_fields(parsed, data_type, text)),
        )
    if isinstance(data_type, ArrayType):
        elements = from_json(text, ArrayType(STRING))
        return when(
            text.startswith("["),
            transform(elements, lambda e: _parse_value(e, data_type.elementType)),
        )
    if data_type == DOUBLE:
        text = trim(text)
        return when(text.isin(*_NON_FINITE), text.try_cast("double")).otherwise(
            parse_decimal(text)
        )
    return text
