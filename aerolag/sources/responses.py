"""Raw responses from the polled APIs: one row per HTTP call, with its status and body."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.json_repair import repair_json_column
from aerolag.functions.json_values import JsonDocument
from aerolag.operators.projection import with_column_once
from aerolag.sources.schemas import TABLE_SCHEMAS
from aerolag.storage.files import HadoopFileSystem
from aerolag.storage.store import empty_dataframe

BODY = JsonDocument("body")

_MIN_ERROR_STATUS = 400


def read_responses(
    spark: SparkSession, landing_dir: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the responses in ``landing_dir`` using the declared schema of ``table_name``.

    A missing directory means that no data has landed, so the result is an empty DataFrame.
    """
    if not HadoopFileSystem(spark, landing_dir).exists(landing_dir):
        return empty_dataframe(spark, TABLE_SCHEMAS[table_name])
    return (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        .format(file_format)
        .load(landing_dir)
    )


def call_succeeded() -> Column:
    """Return whether the HTTP status is below 400, or null if there was no response."""
    return F.col("status") < _MIN_ERROR_STATUS


def with_body(responses: DataFrame) -> DataFrame:
    """Parse the ``payload`` of each successful call into the column that ``BODY`` reads.

    Only payloads that Spark fails to parse and that end in a closing brace are sent to Python for
    repair, then parsed again. The result does not depend on the session configuration.
    """
    payload = F.when(call_succeeded(), F.col("payload"))
    body = F.col(BODY.column)
    parsed = with_column_once(responses, BODY.column, BODY.parse(payload))
    needs_repair = body.isNull() & F.rtrim(payload, F.lit(" \t\n\r")).endswith("}")
    repaired_body = BODY.parse(repair_json_column(F.when(needs_repair, payload)))
    return with_column_once(parsed, BODY.column, F.coalesce(body, repaired_body))
