"""Warehouse database in the Spark session catalog, and its naming conventions."""

import hashlib
from collections.abc import Iterable
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, substring_index, when
from pyspark.sql.types import BooleanType, IntegerType, StructType

from hourbook.functions.columns import all_not_null
from hourbook.operators.frames import conform_to_schema
from hourbook.operators.joins import build_key_prefilter, union_by_name
from hourbook.sources.firm import Firm
from hourbook.sources.schemas import ALL_SCHEMAS
from hourbook.sources.storage import held
from hourbook.sources.tables import KeyedTable

# Tables whose warehouse name is not simply the upper-cased source name.
_TABLE_NAME_OVERRIDES = {
    "title_history": "CONSULTANT_TITLE_HISTORY",
    "billing_rate": "PROJECT_BILLING_RATE",
    "timesheet": "CONSULTANT_DELIVERABLE",
}
_PARTITIONS_PER_STATEMENT = 500
_COMPARED_ROWS_PER_TASK = 500_000


def warehouse_name(table: str) -> str:
    """Return the warehouse table name for a source table."""
    return _TABLE_NAME_OVERRIDES.get(table, table.upper())


def warehouse_schema(table: str) -> StructType:
    """Return the table's schema with upper-case column names and booleans mapped to integers."""
    schema = StructType()
    for field in ALL_SCHEMAS[table]:
        is_boolean = field.dataType == BooleanType()
        schema.add(field.name.upper(), IntegerType() if is_boolean else field.dataType)
    return schema


def to_warehouse_format(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast columns to match the table's ``warehouse_schema``."""
    return conform_to_schema(
        df.toDF(*map(str.upper, df.columns)), warehouse_schema(table)
    )


class Warehouse:
    """Parquet tables under one location, from which the default database name is derived.

    The tables are external, so a session with an empty catalog can read the existing data as soon
    as it recreates them.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self._spark = spark
        self._location = location
        self.database = (
            database or f"hourbook_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        )

    @classmethod
    def of(cls, firm: Firm, database: str | None, tables: Iterable[str]) -> "Warehouse":
        """Open the output folder's single warehouse, creating the given tables if missing."""
        warehouse = cls(firm.spark, firm.path("warehouse"), database)
        warehouse.create_database()
        for table in tables:
            warehouse.create_table(warehouse_name(table), warehouse_schema(table))
        return warehouse

    def create_database(self) -> None:
        location = _quote_literal(self._location)
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self._location}/{name}"

    def create_table(self, name: str, schema: StructType) -> None:
        """Create the table if it does not exist."""
        if not self._spark.catalog.tableExists(self._full_name(name)):
            path = self.path(name)
            self._spark.catalog.createTable(
                self._full_name(name), path, "parquet", schema
            )

    def create_partitioned_table(self, name: str, schema: StructType) -> None:
        """Create the table if it does not exist, partitioned by its last column.

        Only partitions registered in the catalog are visible to queries.
        """
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._full_name(name)} ({schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({schema.names[-1]}) LOCATION {_quote_literal(self.path(name))}"
        )

    def attach_all(self, name: str) -> None:
        """Register every partition directory in the catalog."""
        self._spark.catalog.recoverPartitions(self._full_name(name))

    def attach_only(self, name: str, partition_values: DataFrame) -> None:
        """Register the given integer partitions and drop all others, without deleting files."""
        table, (column,) = self._full_name(name), partition_values.columns
        value = substring_index("partition", "=", -1).cast("bigint")
        registered = self._spark.sql(f"SHOW PARTITIONS {table}").select(
            value.alias(column)
        )
        tagged_dfs = [
            partition_values.withColumn("_add", lit(True)),
            registered.withColumn("_add", lit(False)),
        ]
        partition_changes = (
            union_by_name(tagged_dfs)
            .groupBy(column)
            .agg(bool_and("_add").alias("_add"), bool_and(~col("_add")).alias("_drop"))
            .filter("_add or _drop")
            .toLocalIterator()
        )
        while chunk := list(islice(partition_changes, _PARTITIONS_PER_STATEMENT)):
            for action, separator, flag in (
                ("DROP IF EXISTS", ", ", "_drop"),
                ("ADD IF NOT EXISTS", " ", "_add"),
            ):
                partitions = [
                    f"PARTITION ({column} = '{row[0]}')" for row in chunk if row[flag]
                ]
                if partitions:
                    self._spark.sql(
                        f"ALTER TABLE {table} {action} {separator.join(partitions)}"
                    )

    def seed(self, name: str, df: DataFrame) -> None:
        """Create a lookup table if needed, and insert rows whose key (first column) is missing."""
        self.create_table(name, df.schema)
        self.insert(name, df.join(self.read(name), df.columns[0], "left_anti"))

    def read(self, name: str) -> DataFrame:
        self.refresh(name)
        return self._spark.table(self._full_name(name))

    def refresh(self, name: str) -> None:
        """Refresh cached table metadata to pick up writes made through ``keyed_table``."""
        self._spark.catalog.refreshTable(self._full_name(name))

    def keyed_table(self, name: str) -> KeyedTable:
        """Open the table's files for crash-safe writes, keyed by the first column."""
        schema = self.read(name).schema
        return KeyedTable(
            self._spark, self.path(name), schema, schema.names[:1], shared=True
        )

    def upsert(
        self, name: str, df: DataFrame, target_filter: Column | None = None
    ) -> None:
        """Insert or replace rows by key, leaving rows with other keys unchanged.

        New rows are appended; the table is rewritten only if an existing row has to change.
        ``target_filter`` limits which existing rows are compared, so it must match every row whose
        key appears in ``df``.
        """
        table = self.keyed_table(name)
        existing = (
            table.read()
            if target_filter is None
            else table.read().filter(target_filter)
        )
        if existing.isEmpty():
            table.append(df)
        else:
            with held(
                _differences(existing, conform_to_schema(df, table.schema))
            ) as diff_df:
                if diff_df.filter("_is_stored").isEmpty():
                    table.append(diff_df)
                else:
                    table.upsert(df)
        self.refresh(name)

    def insert(self, name: str, df: DataFrame, replace: bool = False) -> None:
        """Append rows to the table, or overwrite it if ``replace`` is set."""
        df.write.insertInto(self._full_name(name), overwrite=replace)

    def _full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def _differences(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows with a new or null key, plus outdated rows flagged ``_is_stored``.

    An existing row is outdated if ``incoming`` contains its key but has fewer copies of the row.
    Each row is shuffled once, and the partition count scales with the input to keep sorts small.
    """
    key = incoming.columns[0]
    n_existing = existing.count()
    n_incoming = incoming.count()
    if n_existing > n_incoming:
        existing = build_key_prefilter(incoming, key)(existing)
    combined = existing.filter(all_not_null(key)).withColumn("_is_stored", lit(True))
    combined = combined.unionByName(incoming.withColumn("_is_stored", lit(False)))
    combined = combined.repartition(
        (n_existing + n_incoming) // _COMPARED_ROWS_PER_TASK + 1, key
    )

    window = Window.partitionBy(key).orderBy(*incoming.columns)
    is_stored = col("_is_stored")
    key_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    count_diff = F.sum(when(is_stored, 1).otherwise(-1)).over(peer_window)
    is_outdated = is_stored & bool_or(~is_stored).over(key_window) & (count_diff > 0)
    is_new = ~bool_or(is_stored).over(key_window)
    return (
        combined.withColumn("_differs", is_new | is_outdated)
        .filter("_differs")
        .drop("_differs")
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
