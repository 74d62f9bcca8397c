"""Create the warehouse tables and load the firm's source tables into them."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from hourbook import policy
from hourbook.operators.frames import create_literal_df
from hourbook.operators.joins import union_by_name
from hourbook.sources.firm import Firm, Source
from hourbook.sources.warehouse import Warehouse, to_warehouse_format, warehouse_name

logger = logging.getLogger(__name__)

# Planning documents are working state, not reporting data.
EXCLUDED_TABLES = ("project_document",)

_LOOKUP_TABLES = {
    "TITLE": ("TITLE_LEVEL int, TITLE_NAME string", policy.TITLES),
    "BUSINESS_UNIT": ("UNIT_CODE int, UNIT_NAME string", policy.UNITS),
}
_AUDIT_SCHEMA = (
    "source_table string, target_table string, load_status string, rows_loaded bigint,"
    " distinct_keys bigint, null_cells bigint"
)


def source_inventory(
    spark: SparkSession, source: Source, exclude: Collection[str] = EXCLUDED_TABLES
) -> DataFrame:
    """Preview a load by listing each source table with its target table and row count."""
    firm = Firm(spark, source)
    return union_by_name(
        firm.read(table).selectExpr(
            *_table_label_exprs(table),
            "count(*) as row_count",
            "count(*) = 0 as is_empty",
        )
        for table in _get_tables_to_load(firm, exclude)
    )


def warehouse_setup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
    exclude: Collection[str] = EXCLUDED_TABLES,
) -> DataFrame:
    """Create any missing warehouse objects and return the columns that the warehouse reports.

    Existing tables keep their rows, and only missing rows are added to the title and unit lookups.
    Nothing is created if a source table lacks a declared column or has a type mismatch.
    """
    firm = Firm(spark, source, output)
    tables = _get_tables_to_load(firm, exclude)
    for table in tables:
        firm.check_schema(table)
    warehouse = Warehouse.of(firm, database, tables)
    for name, (schema, labels) in _LOOKUP_TABLES.items():
        warehouse.seed(name, create_literal_df(spark, labels.items(), schema))
    columns = [
        (name, column.upper(), position, data_type)
        for name in [*map(warehouse_name, tables), *_LOOKUP_TABLES]
        for position, (column, data_type) in enumerate(
            warehouse.read(name).dtypes, start=1
        )
    ]
    return create_literal_df(
        spark,
        columns,
        "table_name string, column_name string, column_no int, data_type string",
    )


def warehouse_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
    exclude: Collection[str] = EXCLUDED_TABLES,
    replace: bool = False,
) -> DataFrame:
    """Append the firm's tables to the warehouse and return post-load audit metrics.

    Tables load sequentially, and the first failure aborts the load. Empty tables are skipped
    with a warning. With ``replace``, each target is overwritten instead of appended to.
    """
    source_firm = Firm(spark, source)
    tables = _get_tables_to_load(source_firm, exclude)
    warehouse = Warehouse.of(Firm(spark, source, output), database, tables)
    audits = []
    for table in tables:
        source_df = to_warehouse_format(source_firm.read(table), table)
        target = warehouse_name(table)
        if is_empty := source_df.isEmpty():
            logger.warning("Skipping %s: it has no rows.", table)
        if replace or not is_empty:
            observation = Observation()
            warehouse.insert(
                target,
                source_df.observe(observation, count("*").alias("rows")),
                replace,
            )
            logger.info(
                "Loaded %d rows into %s.", observation.get.get("rows", 0), target
            )
        audits.append(
            _audit_table(
                warehouse.read(target), table, "skipped" if is_empty else "loaded"
            )
        )
    # Collect the audits (one row per table) so that using the result does not rescan the warehouse.
    return create_literal_df(spark, union_by_name(audits).collect(), _AUDIT_SCHEMA)


def _get_tables_to_load(firm: Firm, exclude: Collection[str]) -> list[str]:
    tables = [table for table in firm.table_names() if table not in exclude]
    if not tables:
        raise ValueError("The source holds no table to load.")
    return tables


def _table_label_exprs(table: str) -> list[str]:
    return [f"'{table}' as source_table", f"'{warehouse_name(table)}' as target_table"]


def _audit_table(target_df: DataFrame, table: str, status: str) -> DataFrame:
    null_count_expr = " + ".join(
        f"int({column} is null)" for column in target_df.columns
    )
    return target_df.select(
        target_df.columns[0], expr(null_count_expr).alias("nulls")
    ).selectExpr(
        *_table_label_exprs(table),
        f"'{status}' as load_status",
        "count(*) as rows_loaded",
        f"count(distinct {target_df.columns[0]}) as distinct_keys",
        "coalesce(sum(nulls), 0) as null_cells",
    )
