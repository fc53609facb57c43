"""File-based tables under a common warehouse location, and the star schema built on them."""

from lotwise.warehouse.spec import Partition, TableSpec, by_date, columns
from lotwise.warehouse.table import Table, Warehouse

__all__ = ["Partition", "Table", "TableSpec", "Warehouse", "by_date", "columns"]
