"""Parse population updates from the ``body`` of raw JSON files, in batch or streaming mode.

A file is readable if it is a single strict JSON object or a single array of objects. Bodies are
parsed as ``VARIANT`` rather than with a fixed schema to preserve the JSON type of every value, so
a population written as a string is not coerced to a number. Spark's JSON parser rejects nesting
or numbers beyond about a thousand levels or digits, so such files are treated as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _json_type(value: Column) -> Column:
    """Return a JSON value's type: boolean, bigint, double, string, array or struct; null for JSON null."""
    type_name = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    return (
        F.when(type_name == "object", "struct")
        .when(type_name == "decimal", "double")
        .when(type_name != "void", type_name)
    )


def _parse_objects(files: DataFrame) -> DataFrame:
    """Explode each file into one row per JSON ``object``. An unreadable file yields one null object."""
    # With this setting, a duplicate key takes its last value instead of failing the file.
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the body
    # in an array with its own hash as a sentinel, since the body cannot contain that hash.
    body_hash = F.sha2("body", 256)
    wrapped_body = F.concat(
        F.lit("["), F.col("body"), F.lit(',"'), body_hash, F.lit('"]')
    )
    content = F.when(
        F.try_variant_get("_sealed", "$[1]", "string") == body_hash,
        F.coalesce(
            F.try_variant_get("_sealed", "$[0]", "array<map<string, variant>>"),
            F.array(F.try_variant_get("_sealed", "$[0]", "map<string, variant>")),
        ),
    )
    is_readable = F.forall("_content", lambda item: item.isNotNull())
    return (
        files.withColumn("_sealed", F.try_parse_json(wrapped_body))
        .withColumn("_content", content)
        .withColumn(
            "object",
            F.explode(
                F.when(is_readable, F.col("_content")).otherwise(F.array(F.lit(None)))
            ),
        )
        .drop("body", "_sealed", "_content")
    )


def _extract_field(name: str, data_type: str, *allowed_types: str) -> Column:
    value = F.try_element_at("object", F.lit(name))
    return F.when(_json_type(value).isin(*allowed_types), value.try_cast(data_type))


def parse_updates(files: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag and the parsed fields, one row per update.

    An unreadable file yields one row of nulls. A field that is missing or has the wrong type is null.
    Enables ``spark.sql.variant.allowDuplicateKeys`` for the session and does not restore it.
    """
    return (
        _parse_objects(files)
        .withColumns(
            {
                "readable": F.col("object").isNotNull(),
                "city": _extract_field("city", "string", "string"),
                "country": _extract_field("country", "string", "string"),
                "population_m": _extract_field(
                    "population_M", "double", "bigint", "double"
                ),
                "updated_at_ts": _extract_field("updated_at_ts", "string", "string"),
            }
        )
        .drop("object")
    )


def _field_types(objects: DataFrame, *keys: str) -> DataFrame:
    observed_types = F.col("kinds")
    data_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(F.sort_array(observed_types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        objects.select(*keys, F.explode("object").alias("field", "value"))
        .select(*keys, "field", _json_type(F.col("value")).alias("kind"))
        .groupBy(*keys, "field")
        .agg(F.collect_set("kind").alias("kinds"), F.count("kind").alias("filled"))
        .select(*keys, "field", data_type.alias("data_type"), "filled")
    )


def infer_schema(files: DataFrame) -> DataFrame:
    """Return each top-level ``field`` in the readable files, its ``data_type`` and non-null count (``filled``).

    Mixed numeric types widen to double. Other mixed types and all-null fields fall back to string.
    Enables ``spark.sql.variant.allowDuplicateKeys`` for the session and does not restore it.
    """
    return _field_types(_parse_objects(files))


def detect_schema_drift(files: DataFrame, schema: DataFrame) -> DataFrame:
    """Return (path, field, finding, expected_type, found_type) for files that deviate from an inferred schema.

    A file is ``unreadable`` as a whole, or a field is a ``new_field``, has the ``wrong_type`` or is
    ``missing`` from one of its objects. String fields accept any type, and double fields accept integers.
    The files are scanned several times.
    """
    objects = _parse_objects(files)
    object_counts = objects.groupBy("path").agg(F.count("object").alias("objects"))
    fields = schema.agg(
        F.collect_list(F.struct("field", F.col("data_type").alias("expected_type")))
    ).scalar()
    expected = object_counts.withColumn("fields", F.when(F.col("objects") > 0, fields))
    expected = expected.select("path", "objects", F.inline_outer("fields"))
    actual = _field_types(objects, "path").withColumnRenamed("data_type", "found_type")
    is_compatible = F.expr(
        "expected_type IN (found_type, 'string') OR expected_type = 'double' AND found_type = 'bigint'"
    )
    finding = (
        F.when(F.col("objects") == 0, "unreadable")
        .when(F.isnull("expected_type"), "new_field")
        .when((F.col("filled") > 0) & ~is_compatible, "wrong_type")
        .when(F.coalesce("filled", F.lit(0)) < F.col("objects"), "missing")
    )
    comparison = expected.join(actual, ["path", "field"], "full").withColumn(
        "finding", finding
    )
    return comparison.filter("finding IS NOT NULL").select(
        "path", "field", "finding", "expected_type", "found_type"
    )
