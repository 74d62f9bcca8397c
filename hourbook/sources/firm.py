"""Access to the firm's source tables and a job's output tables."""

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hourbook.operators.frames import conform_to_schema, create_empty_df
from hourbook.sources.schemas import ALL_SCHEMAS, SCHEMAS, primary_key, working_schema
from hourbook.sources.storage import Folder, scratch_folder
from hourbook.sources.tables import BatchLog, KeyedTable, LayeredTable, write_table

Source = str | Mapping[str, DataFrame]


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """The given folder, or else a new one under ``spark.checkpoint.dir``."""
    return output or scratch_folder(spark, "output")


class Firm:
    """Reads the firm's tables from a source and writes all results to an output folder.

    The source is a folder of ``<table>.parquet`` files or folders, or a mapping from table names
    to DataFrames. It is read-only: a job that updates a source table writes a working copy to the
    output folder, and later jobs with the same output folder read that copy. The output defaults
    to a new folder under ``spark.checkpoint.dir``. Tables listed in ``optional`` are treated as
    empty if they are missing from the source.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        optional: Collection[str] = (),
    ):
        if output and str(output).rstrip("/") == str(source).rstrip("/"):
            raise ValueError("The output folder must not be the source folder.")
        self.spark = spark
        self._source = source
        self._output = output
        self._optional = optional
        self._copies: dict[str, KeyedTable] = {}

    @classmethod
    def of_output(cls, spark: SparkSession, output: str) -> "Firm":
        """Open an existing output folder, without a source, to read a job's results."""
        if not Folder(spark, str(output)).exists():
            raise FileNotFoundError(f"The output folder {output} does not exist.")
        return cls(spark, {}, output)

    @cached_property
    def output(self) -> str:
        return resolve_output_folder(self.spark, self._output)

    def table_names(self) -> list[str]:
        """List the tables in ``SCHEMAS`` that exist in the source."""
        if isinstance(self._source, Mapping):
            return [table_name for table_name in SCHEMAS if table_name in self._source]
        folder = Folder(self.spark, str(self._source))
        if not folder.exists():
            raise FileNotFoundError(f"The source folder {self._source} does not exist.")
        return [
            table_name for table_name in SCHEMAS if folder.has(f"{table_name}.parquet")
        ]

    def read(self, table_name: str) -> DataFrame:
        """Read a table from its working copy if one was written, otherwise from the source."""
        may_have_working_copy = self._output or table_name in self._copies
        if (
            may_have_working_copy
            and self.working_copy(table_name).last_batch is not None
        ):
            return (
                self.working_copy(table_name)
                .read()
                .select(*ALL_SCHEMAS[table_name].names)
            )
        return self.original(table_name)

    def folder_of(self, table_name: str) -> str | None:
        """Return the path that ``read`` loads, or None if it uses a source DataFrame."""
        if self.working_copy(table_name).last_batch is not None:
            return self.path(f"{table_name}.parquet")
        return (
            None
            if isinstance(self._source, Mapping)
            else f"{self._source}/{table_name}.parquet"
        )

    def check_schema(self, table_name: str) -> None:
        """Raise ValueError if a declared column is missing from the source or has another type."""
        if isinstance(self._source, Mapping):
            source_df = self._source[table_name]
        else:
            source_df = self.spark.read.parquet(f"{self._source}/{table_name}.parquet")
        actual_types = {
            column.lower(): data_type for column, data_type in source_df.dtypes
        }
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in ALL_SCHEMAS[table_name]
        }
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')} instead of {data_type}"
            for column, data_type in expected_types.items()
            if actual_types.get(column) != data_type
        ]
        if mismatches:
            raise ValueError(
                f"The source table {table_name} is not as declared: {'; '.join(mismatches)}."
            )

    def working_copy(self, table_name: str) -> KeyedTable:
        """Return the writable copy of a source table, including its derived columns."""
        if table_name not in self._copies:
            schema = working_schema(table_name)
            self._copies[table_name] = KeyedTable(
                self.spark,
                self.path(f"{table_name}.parquet"),
                schema,
                [primary_key(table_name)],
                initial=conform_to_schema(self.original(table_name), schema),
            )
        return self._copies[table_name]

    def keyed_table(
        self,
        table_name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> KeyedTable:
        """Open an output table that a job updates incrementally across runs."""
        return KeyedTable(
            self.spark, self.path(f"{table_name}.parquet"), schema, keys, partition_by
        )

    def layered_table(
        self,
        table_name: str,
        schema: StructType | str,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
    ) -> LayeredTable:
        """Open a streaming output table whose batches are merged by key using ``agg_exprs``."""
        return LayeredTable(self.spark, self.path(table_name), schema, keys, agg_exprs)

    def batch_log(self, table_name: str, schema: StructType | str) -> BatchLog:
        """Open an output table to which each batch appends rows."""
        return BatchLog(self.spark, self.path(f"{table_name}.parquet"), schema)

    def write(
        self, table_name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite an output table and read it back."""
        return write_table(df, self.path(f"{table_name}.parquet"), partition_by)

    def write_partition(
        self, table_name: str, df: DataFrame, column: str, value: object
    ) -> DataFrame:
        """Overwrite one output partition, even if ``df`` is empty, and read it back."""
        written_df = write_table(
            df.drop(column), self.path(f"{table_name}.parquet/{column}={value}")
        )
        return written_df.withColumn(column, lit(value)).select(*df.columns)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.output}/{name}"

    def original(self, table_name: str) -> DataFrame:
        """Read a table from the source, ignoring any working copy."""
        schema = ALL_SCHEMAS[table_name]
        if table_name in self._optional and table_name not in self.table_names():
            return create_empty_df(self.spark, schema)
        if isinstance(self._source, Mapping):
            return conform_to_schema(self._source[table_name], schema)
        return self.spark.read.schema(schema).parquet(
            f"{self._source}/{table_name}.parquet"
        )
