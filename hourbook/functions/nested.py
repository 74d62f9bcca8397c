"""Helpers for arrays, structs, maps and JSON variant values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import schema_of_variant, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from hourbook.functions.columns import ColumnLike, as_column


def json_text(value: ColumnLike) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return _cast_if_type_matches(value, "STRING", "string")


def json_boolean(value: ColumnLike) -> Column:
    """Cast a variant to boolean if it is a JSON boolean, otherwise return null."""
    return _cast_if_type_matches(value, "BOOLEAN", "boolean")


def json_integer(value: ColumnLike, sql_type: str = "bigint") -> Column:
    """Cast a JSON integer variant to ``sql_type``; return null for other types or on overflow."""
    return _cast_if_type_matches(value, "BIGINT", sql_type)


def json_number(value: ColumnLike, sql_type: str) -> Column:
    """Cast a JSON number variant to ``sql_type``; return null for other types or on overflow."""
    return _cast_if_type_matches(value, "BIGINT|DECIMAL|DOUBLE", sql_type)


def _cast_if_type_matches(
    value: ColumnLike, type_pattern: str, sql_type: str
) -> Column:
    """Cast a variant only if its type matches ``type_pattern``, otherwise return null.

    An unchecked cast would also coerce "12" or true to a number, and 12 to a string.
    """
    value = as_column(value)
    return when(
        schema_of_variant(value).rlike(f"^({type_pattern})"), value.try_cast(sql_type)
    )


def format_dates_as_strings(df: DataFrame) -> DataFrame:
    """Cast all dates to yyyy-MM-dd strings, including those nested in arrays, maps and structs."""
    return df.select(
        *(df[f.name].cast(_replace_date_types(f.dataType)) for f in df.schema)
    )


def _replace_date_types(dtype: DataType) -> DataType:
    match dtype:
        case DateType():
            return StringType()
        case ArrayType():
            return ArrayType(_replace_date_types(dtype.elementType))
        case MapType():
            return MapType(
                _replace_date_types(dtype.keyType), _replace_date_types(dtype.valueType)
            )
        case StructType():
            return StructType(
                [StructField(f.name, _replace_date_types(f.dataType)) for f in dtype]
            )
    return dtype
