"""Helpers to create DataFrames, conform them to a schema and apply updates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from hourbook.functions.columns import explode_records


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)


def create_literal_df(
    spark: SparkSession, records: Iterable[tuple], fields: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    return spark.range(1, numPartitions=1).select(explode_records(records, fields))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with null."""
    column_exprs = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"cast({column_exprs.get(f.name, 'null')} as {f.dataType.simpleString()}) as `{f.name}`"
            for f in schema
        )
    )


def apply_updates(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``updates`` to rows with matching keys, leaving other rows and columns unchanged."""
    update_cols = [name for name in updates.columns if name not in keys]
    new_values = updates.select(*keys, struct(*update_cols).alias("_new"))
    assignments = {
        name: expr(f"if(_new is null, {name}, _new.{name})") for name in update_cols
    }
    return df.join(new_values, list(keys), "left").withColumns(assignments).drop("_new")
