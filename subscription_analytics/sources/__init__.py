"""Table schemas, readers and loaders for the four platform tables."""

from subscription_analytics.sources.tables import (
    CONTENT_CONSUMPTION_SCHEMA,
    CONTENTS_SCHEMA,
    PLAN_CATALOGUE_SCHEMA,
    SCHEMAS,
    SUBSCRIBERS_SCHEMA,
    PlatformTables,
    read_table,
    read_tables,
    stack_platforms,
)

__all__ = [
    "CONTENT_CONSUMPTION_SCHEMA",
    "CONTENTS_SCHEMA",
    "PLAN_CATALOGUE_SCHEMA",
    "SCHEMAS",
    "SUBSCRIBERS_SCHEMA",
    "PlatformTables",
    "read_table",
    "read_tables",
    "stack_platforms",
]
