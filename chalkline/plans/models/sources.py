"""Register input tables in the catalog so that model SQL can reference them."""

from chalkline.schemas import SCHEMAS
from chalkline.sources.tables import read_validated, get_input_redirect, get_table_path
from chalkline.sources.warehouse import Warehouse


def register_source(warehouse: Warehouse, data_dir: str, name: str) -> str:
    """Validate an input table's schema and return its catalog name for use in views.

    A table in the data directory is registered in place as ``source.<name>``.
    """
    read_validated(warehouse.spark, data_dir, name)
    if catalog_table := get_input_redirect(warehouse.spark, name):
        return catalog_table
    warehouse.catalog.point_at(
        f"source.{name}", SCHEMAS[name], get_table_path(data_dir, name)
    )
    return warehouse.catalog.name(f"source.{name}")
