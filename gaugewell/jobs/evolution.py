"""Schema evolution: load messages with multiple writer schemas into one lake table, adding columns for new fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gaugewell.operators.messages import (
    decode_messages,
    is_decoded,
    select_undecodable_messages,
)
from gaugewell.operators.readings import to_raw_readings
from gaugewell.schemas import READING_COLUMNS, WRITER_SCHEMAS, WriterSchemas
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.storage import cached
from gaugewell.sources.table import Table


def load_evolving_messages(
    messages: DataFrame,
    lake: Table,
    undecodable: Table,
    load_number: int = 0,
    writer_schemas: WriterSchemas = WRITER_SCHEMAS,
) -> None:
    """Append readings one writer schema at a time, oldest first, adding any new columns to the table.

    Messages are decoded once and no existing file is rewritten. ``load_number`` must increase with each new load;
    retrying a load appends only the data it has not yet committed.
    """
    decoded = decode_messages(messages.drop("msg_key", "arrival_time"), writer_schemas)
    with cached(
        decoded.withColumn("payload", when(~is_decoded(), col("payload")))
    ) as rows:
        for schema_id, schema in sorted(writer_schemas.items()):
            extra_columns = [
                field["name"]
                for field in schema["fields"]
                if field["name"] not in READING_COLUMNS
            ]
            readings = to_raw_readings(
                rows.filter(is_decoded() & (col("schema_id") == schema_id)),
                *extra_columns,
            )
            lake.add_columns(readings.schema)
            lake.append(
                readings, BatchId(f"load:{schema_id}", load_number), arranged=True
            )
        undecodable.append(
            select_undecodable_messages(rows), BatchId("load", load_number)
        )
