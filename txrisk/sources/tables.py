"""Read the Parquet tables in a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk import schema
from txrisk.session import parallelism

TABLE_SCHEMAS = {
    "tx_history": schema.LANDED_TRANSACTION,
    "tx_messages": schema.MESSAGE,
    "alerts": schema.STORED_ALERT,
    "alert_files": schema.ARCHIVED_FILE,
    "chargebacks": schema.CHARGEBACK,
    "risk_rules": schema.RISK_RULE,
    "events": schema.SHOP_EVENT,
}

_SPLIT_BYTES = 128 * 1024 * 1024
_TASK_WAVES_PER_BATCH = 8


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which can be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame. No Parquet footers are read until the query runs."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: StructType,
    batch_limit: int | None = None,
    **options,
) -> DataFrame:
    """Stream Parquet files as they arrive, reading each file once.

    A micro-batch contains at most ``batch_limit`` files. By default, it is sized for a few waves of tasks.
    """
    reader = spark.readStream.schema(columns).options(**options)
    if batch_limit:
        return reader.option("maxFilesPerTrigger", batch_limit).parquet(path)
    return reader.option(
        "maxBytesPerTrigger", _TASK_WAVES_PER_BATCH * parallelism(spark) * _SPLIT_BYTES
    ).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a streaming DataFrame."""
    # The file source accepts a single file only when its path is a glob pattern.
    return stream_parquet(
        spark, get_table_path(data_dir, "{" + name + "}"), TABLE_SCHEMAS[name]
    )
