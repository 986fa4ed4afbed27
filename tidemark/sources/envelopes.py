"""Parse the JSON envelope that wraps the records in each bronze file.

Each record is parsed as a separate variant, so the variant size limit doesn't apply to the whole
file and records don't affect how other records are parsed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casts import read_time
from tidemark.functions.json_values import (
    allow_duplicate_keys,
    escape_numbers,
    parse_fitting_json,
)
from tidemark.functions.sharing import evaluate_once

_HEADER_FIELDS = (
    "fetched_at: string, endpoint: string, run_id: string, row_count: variant"
)
ENVELOPE_SCHEMA = f"struct<{_HEADER_FIELDS}, data: array<variant>>"


def with_envelope(bronze: DataFrame) -> DataFrame:
    """Parse each file body into an ``envelope`` column.

    The envelope is null unless the body is a single valid JSON object, and its ``data`` is null
    unless it is an array. Only the few files without a data array are reparsed for header fields.
    """
    allow_duplicate_keys(bronze.sparkSession)
    body = F.col("body")
    parsed_header = parse_fitting_json(body, f"struct<{_HEADER_FIELDS}>")
    null_data = F.lit(None).cast("array<variant>")
    envelope = F.coalesce(
        parse_fitting_json(body, ENVELOPE_SCHEMA),
        evaluate_once(
            parsed_header, lambda header: header.withField("data", null_data)
        ),
    )
    return bronze.withColumn("envelope", envelope)


def preserve_number_precision(bronze: DataFrame) -> DataFrame:
    """Escape numbers in each body so records can be serialized back to JSON without rounding."""
    return bronze.withColumn("body", escape_numbers(F.col("body")))


def explode_records(bronze: DataFrame, record_type: str) -> DataFrame:
    """Explode each envelope's data array into rows with a zero-based ``position`` and a ``record``.

    Fields that can't be cast to ``record_type`` are null. The envelope's ``fetched_at`` is added as
    a timestamp. A file with no records yields one row with a null position, so no file is dropped;
    if the file is unreadable, that row has ``unreadable_body`` set.
    """
    records = F.transform(
        "envelope.data", lambda record: F.try_variant_get(record, "$", record_type)
    )
    return (
        with_envelope(bronze)
        .withColumns(
            {
                "fetched_at": read_time(F.col("envelope.fetched_at")),
                "unreadable_body": F.when(F.col("envelope").isNull(), F.col("body")),
            }
        )
        .select("*", F.posexplode_outer(records).alias("position", "record"))
        .withColumn("position", F.col("position").cast("bigint"))
        .drop("body", "envelope")
    )
