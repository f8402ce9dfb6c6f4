"""Typed values out of parsed JSON (``VARIANT`` columns). A value of the wrong shape is null and harms no other."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from propstar.functions.numbers import parse_number
from propstar.functions.text import parse_boolean

Reader = Callable[[Column], Column]


def json_type(value: Column) -> Column:
    """One of ``string``, ``number``, ``boolean``, ``array``, ``object`` and ``null``."""
    names = F.expr(
        "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',"
        " 'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object', 'VOI', 'null')"
    )
    return F.try_element_at(names, F.substring(F.schema_of_variant(value), 1, 3))


def json_string(value: Column) -> Column:
    """A JSON string, decoded."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_string_or_number(value: Column) -> Column:
    """A JSON string or number, as text."""
    return F.when(json_type(value).isin("string", "number"), value.try_cast("string"))


def json_identifier(value: Column) -> Column:
    """A JSON string or integer, as text. Integers beyond 64 bits arrive as decimals without a fraction."""
    usable = F.schema_of_variant(value).rlike(
        r"\A(STRING|BIGINT|DECIMAL\((19|[23][0-9]),0\))\z"
    )
    return F.when(usable, value.try_cast("string"))


def json_container(value: Column) -> Column:
    """A JSON object or list, as JSON text."""
    return F.when(json_type(value).isin("object", "array"), value.try_cast("string"))


def to_raw_json_type(data_type: DataType) -> DataType:
    """The type with its structs and arrays kept and every leaf left as unread JSON."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_raw_json_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_raw_json_type(data_type.elementType))
    return VariantType()


def parse_leaf_fields(
    value: Column, data_type: DataType, readers: Mapping[str, Reader], name: str = ""
) -> Column:
    """Turn a value of type ``skeleton(data_type)`` into one of ``data_type``.

    Booleans and numbers may also arrive as strings. ``readers`` overrides how the leaves of a given name are read.
    """
    if isinstance(data_type, StructType):
        fields = [
            parse_leaf_fields(value[f.name], f.dataType, readers, f.name).alias(f.name)
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: parse_leaf_fields(
                element, data_type.elementType, readers, name
            ),
        )
    if name in readers:
        return readers[name](value)
    if isinstance(data_type, StringType):
        return json_string(value)
    if isinstance(data_type, BooleanType):
        return parse_boolean(value.try_cast("string"))
    return parse_number(value.try_cast("string")).try_cast(data_type)
