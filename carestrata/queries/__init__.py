"""Job entry points: functions of ``(spark, data_dir)`` that run on a directory of Parquet extracts.

Jobs that write use a temporary catalog, seeded with the extracts that represent their initial
state, and read their results back from the output tables. This allows testing a job on
production data without modifying production tables. The ``*_sql`` modules provide independent
DuckDB SQL reference implementations for the tests.
"""

from datetime import date

from pyspark.sql import SparkSession

from carestrata.config import DateWindow, utc_midnight
from carestrata.plans.migration import import_extracts
from carestrata.sources.catalog import Catalog

AREAS = (
    "runs",
    "landing",
    "audit",
    "history",
    "silver",
    "gold",
    "identity",
    "estimates",
    "streams",
)

# Default job dates: the date range already ingested, the run date, and the load timestamp.
LANDED_DAYS = DateWindow(date(2026, 3, 1), date(2026, 3, 14))
TODAY = date(2026, 3, 15)
LOAD_TIME = utc_midnight(2026, 3, 16)


def create_temp_catalog(spark: SparkSession, data_dir: str, *extracts: str) -> Catalog:
    """Create a temporary catalog seeded with the given extracts."""
    catalog = Catalog.temporary(spark)
    import_extracts(catalog, data_dir, extracts)
    return catalog
