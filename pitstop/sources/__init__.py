"""Reading raw tables and reading/writing the feature store's storage layouts."""

from pitstop.sources.tables import TABLE_SCHEMAS, load_source

__all__ = ["TABLE_SCHEMAS", "load_source"]
