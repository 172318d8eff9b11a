"""Catalog registration for querying the warehouse with Spark SQL."""

from filinghouse.plans import incremental
from filinghouse.schemas import STAR_TABLES
from filinghouse.sources.feeds import FEEDS
from filinghouse.sources.warehouse import Warehouse


def register_catalog_tables(warehouse: Warehouse) -> None:
    """Register the stored tables in the session catalog.

    Staging and star tables keep their own names, such as ``star_schema.entity_dim``. Keyed tables
    are exposed as temporary views of their current rows, such as ``published_aggregates`` or
    ``current_reports``.
    """
    audit_trail_tables = [warehouse.archive, warehouse.quarantine, warehouse.ledger]
    audit_trail_tables += [warehouse.verdicts, warehouse.undone_deliveries]
    for table in [
        *map(warehouse.staging, FEEDS),
        *audit_trail_tables,
        *map(warehouse.star, STAR_TABLES),
    ]:
        if table.is_stored():
            table.create_if_absent()

    keyed_tables = [
        warehouse.documents,
        incremental.current_reports(warehouse),
        incremental.current_entities(warehouse),
        incremental.current_financial_fact(warehouse),
    ]
    for keyed in keyed_tables:
        if keyed.table.is_stored():
            keyed.read().createOrReplaceTempView(
                f"{keyed.table.namespace}_{keyed.table.name}"
            )
