"""Bronze schema profiling: the field names and JSON types returned by the API over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json_values import ANY_OBJECT, variant_type
from tidemark.sources.envelopes import with_envelope, explode_records


def profile_schema_drift(bronze: DataFrame) -> DataFrame:
    """Report record counts and dates observed per endpoint, top-level field and JSON type."""
    fields = (
        explode_records(bronze, "map<string, variant>")
        .where(F.col("record").isNotNull())
        .select(
            "endpoint_name",
            "dt",
            F.posexplode_outer("record").alias("nth", "field", "value"),
        )
    )
    # Each record has one first row (null if empty), so these give the total in the same pass.
    is_first_field = F.zeroifnull("nth") == 0
    profile = fields.groupBy(
        "endpoint_name", "field", variant_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(is_first_field).alias("leading"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("days"),
    )
    share = F.col("records") / F.sum("leading").over(
        Window.partitionBy("endpoint_name")
    )
    return profile.select(
        "endpoint_name",
        "field",
        "json_type",
        "records",
        share.alias("share"),
        "first_dt",
        "last_dt",
        "days",
    ).where(F.col("field").isNotNull())


def profile_first_records(bronze: DataFrame) -> DataFrame:
    """Return the first record's field names per endpoint and day, and flag any changes."""
    first_record = F.try_variant_get(
        F.get("envelope.data", 0), "$", f"map<string, {ANY_OBJECT}>"
    )
    field_names = F.col("field_names")
    first_file = F.min(
        F.when(field_names.isNotNull(), F.struct("object_key", field_names))
    )
    endpoint_window = Window.partitionBy("endpoint_name").orderBy("dt")
    return (
        with_envelope(bronze)
        .withColumn(
            "field_names", F.array_join(F.sort_array(F.map_keys(first_record)), ",")
        )
        .groupBy("endpoint_name", "dt")
        .agg(first_file.alias("file"))
        .where(F.col("file").isNotNull())
        .select("endpoint_name", "dt", "file.*")
        .withColumn("changed", field_names != F.lag(field_names).over(endpoint_window))
    )
