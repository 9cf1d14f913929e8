"""Read the mart's documents and customers from configured sources, or else a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import require_settings, get_config_section
from tallyhouse.plans.mart.uploads import CUSTOMER_TABLE
from tallyhouse.sources.database import Database
from tallyhouse.sources.documents import DOCUMENTS, read_documents
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Table, table_path

SOURCE_CUSTOMERS = Table(
    "source_customers",
    """customer_id bigint NOT NULL, full_name string, email string, phone string,
       created_at timestamp_ntz""",
    "Overlapping extracts of the operational customer table",
)


def read_source_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transaction documents. See `read_documents` for the ``documents`` settings."""
    return read_documents(
        spark, _get_source_settings(spark, "documents", data_dir, DOCUMENTS)
    )


def source_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer records with the `SOURCE_CUSTOMERS` columns.

    The ``customers`` settings specify either a ``path`` to a Parquet table or the CSV load
    target, or a database ``url`` and ``table`` with any additional JDBC options.
    """
    settings = dict(
        _get_source_settings(spark, "customers", data_dir, SOURCE_CUSTOMERS)
    )
    if "url" in settings:
        require_settings(settings, "customers", "table")
        table_name = settings.pop("table")
        return extract_customers(Database(spark, settings), table_name)
    require_settings(settings, "customers", "path")
    snapshot = TableStore(spark, settings["path"]).snapshot()
    if CUSTOMER_TABLE in snapshot:
        return snapshot.read(CUSTOMER_TABLE)
    return spark.read.schema(SOURCE_CUSTOMERS.schema).parquet(settings["path"])


def extract_customers(database: Database, table_name: str) -> DataFrame:
    """Extract customers from a database table and conform them to the `SOURCE_CUSTOMERS` schema."""
    extracted_df = database.extract(
        table_name, SOURCE_CUSTOMERS.columns, split_by="customer_id"
    )
    return SOURCE_CUSTOMERS.conform(extracted_df)


def _get_source_settings(
    spark: SparkSession, section: str, data_dir: str, table: Table
) -> Mapping[str, str]:
    return get_config_section(spark, section) or (
        {"path": table_path(data_dir, table)} if data_dir else {}
    )
