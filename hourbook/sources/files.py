"""Read and write CSV reports and JSON documents with lossless round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import StringType, StructType

# RFC 4180 quoting. Nulls are written as \N to distinguish them from empty strings.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    r"""Overwrite ``path`` with CSV files, including headers, and return the data read back.

    Strings resembling the null marker (``\N``, ``\\N``, ...) are escaped with an extra backslash.
    """
    escaped_df = _replace_in_string_columns(df, r"\A(\\+N)\z", r"\\$1")
    if partition_by:
        writer = escaped_df.hint("rebalance", partition_by).write.partitionBy(
            partition_by
        )
    else:
        writer = escaped_df.write
    writer.options(**_CSV_OPTIONS, partitionOverwriteMode="static").csv(
        path, mode="overwrite"
    )
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Malformed records raise an error instead of becoming nulls."""
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, mode="FAILFAST")
    )
    return _replace_in_string_columns(df, r"\A\\(\\+N)\z", "$1").select(*schema.names)


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, including null fields."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines files. Malformed records raise an error instead of becoming nulls."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: when(
                df[name].startswith("\\"), regexp_replace(name, pattern, replacement)
            ).otherwise(df[name])
            for name in string_columns
        }
    )
