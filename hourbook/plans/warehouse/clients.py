"""The client and location dimensions of the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from hourbook import policy
from hourbook.functions.columns import first_matching_rule, map_lookup, all_not_null
from hourbook.operators.frames import create_literal_df
from hourbook.operators.joins import join_lookup
from hourbook.plans.clients.accounts import LOCATIONS_BY_ID
from hourbook.sources.firm import Firm, Source
from hourbook.sources.warehouse import Warehouse, to_warehouse_format, warehouse_name


def client_dimension_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load clients, locations and projects into the warehouse, and map each project to a region.

    Rows are upserted by id, so reruns are idempotent. Projects without a known client are copied to
    ``orphan_projects``, and clients without a known location to ``orphan_clients``; both are still
    loaded. ``link_status`` reports the first missing or unmatched foreign key, or ``ok``.
    """
    firm = Firm(spark, source, output)
    tables = ["client", "project"]
    warehouse = Warehouse.of(firm, database, tables)
    locations = [
        (code, state, city) for code, (_, state, city) in LOCATIONS_BY_ID.items()
    ]
    warehouse.seed(
        "LOCATION",
        create_literal_df(
            spark, locations, "LOCATION_CODE int, STATE string, CITY string"
        ),
    )
    for table in tables:
        warehouse.upsert(
            warehouse_name(table), to_warehouse_format(firm.read(table), table)
        )

    clients = _join_parent(
        warehouse.read("CLIENT"), warehouse.read("LOCATION"), "location", []
    )
    client_cols = ["CLIENT_NAME", "LOCATION_CODE", "location_fault"]
    projects = _join_parent(warehouse.read("PROJECT"), clients, "client", client_cols)
    firm.write("orphan_clients", clients.filter(all_not_null("location_fault")))
    firm.write(
        "orphan_projects",
        projects.filter(all_not_null("client_fault")).drop(*client_cols),
    )

    regions = {code: policy.UNITS[unit] for code, (unit, *_) in LOCATIONS_BY_ID.items()}
    output_cols = ["project_id", "client_id", "client_name", "location_code"]
    return projects.select(
        *(col(name.upper()).alias(name) for name in output_cols),
        map_lookup("LOCATION_CODE", regions).alias("region"),
        coalesce("client_fault", "location_fault", lit("ok")).alias("link_status"),
    )


def _join_parent(
    df: DataFrame, parent_df: DataFrame, parent_name: str, parent_cols: list[str]
) -> DataFrame:
    """Left-join ``parent_cols`` and flag null or unmatched keys in ``<parent_name>_fault``."""
    join_key = parent_df.columns[0]
    lookup_df = parent_df.select(join_key, *parent_cols, lit(True).alias("is_known"))
    violation = first_matching_rule(
        {
            f"missing_{parent_name}": isnull(join_key),
            f"unknown_{parent_name}": isnull("is_known"),
        }
    )
    return (
        join_lookup(df, lookup_df, join_key, "left")
        .withColumn(f"{parent_name}_fault", violation)
        .drop("is_known")
    )
