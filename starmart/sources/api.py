"""Raw responses of the loan web endpoint: parse, validate, flatten.

A response is usable when its status is 200 and its body is JSON with a ``data``
array. Every element of ``data`` becomes one row of the raw API loan table under a
declared schema of 26 text columns; an element that is no object becomes a row of
NULLs. No record is handled in Python.

Values keep the text the body carried: JSON strings as they are, numbers as
written, booleans as ``true``/``false``, JSON null or a missing key as NULL,
unknown keys dropped. Numbers would be rendered anew by the JSON reader, so they are
put in quotes beforehand, behind a mark that tells them from strings. The one
normalisation is that a whole-number id or member id sent as a JSON number loses its
fraction (``10008501.0`` becomes ``10008501``), since ids are compared as text
downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sources.feeds import FEED_COLUMNS

RECORD_SCHEMA = StructType([StructField(c, StringType(), True) for c in FEED_COLUMNS])
NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
ID_COLUMNS = ("id", "member_id")


# Stands before a number put in quotes (a private-use character).
NUMBER_MARK = "\ue000"
# A body without single quotes outside its strings: JSON has none there, but the reader takes them.
_DOUBLE_QUOTED = r"""^(?:[^"']++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+$"""
# What precedes a bare number, whole strings included, and the number.
_BARE_NUMBER = (r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r'(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?)')


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _elements(body: Column) -> Column:
    """The elements of a body's ``data`` array, each as JSON text."""
    return F.from_json(body, "data array<string>")["data"]


def classify(responses: DataFrame) -> DataFrame:
    """Responses with ``_data`` (the elements, numbers quoted) and ``reason`` (NULL when usable).

    reason is 'status' for a non-200 status, 'invalid_json' for a body that is
    not one valid JSON value, 'no_data' for JSON without a ``data`` array.
    """
    quoted = F.regexp_replace("body", _BARE_NUMBER, '$1"' + NUMBER_MARK + '$2"')
    # As the only element of an array, the body is read to its very end.
    valid = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    valid = valid & F.col("body").rlike("(?s)" + _DOUBLE_QUOTED)
    reason = (F.when(F.col("http_status") != 200, F.lit("status"))
              .when(~F.coalesce(valid, F.lit(False)), F.lit("invalid_json"))
              .when(F.col("_data").isNull(), F.lit("no_data")))
    return responses.withColumn("_data", _elements(quoted)).withColumn("reason", reason)


def rejects(classified: DataFrame) -> DataFrame:
    """Unusable responses: response_id, endpoint, http_status, requested_at, reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "response_id", "endpoint", "http_status", "requested_at", "reason")


def _as_written(value: Column, is_id: bool) -> Column:
    """A value's text without number marks; ids sent as whole numbers as plain digits."""
    text = F.replace(value, F.lit(NUMBER_MARK), F.lit(""))
    if not is_id:
        return text
    number = F.when(value.startswith(NUMBER_MARK), text.try_cast("decimal(38,6)"))
    return F.when(number == F.floor(number), number.cast("decimal(38,0)").cast("string")).otherwise(text)


def records(classified: DataFrame, numbered: bool = False) -> DataFrame:
    """One row per element of ``data`` of every usable response.

    Columns: the 26 feed columns as text, then response_id and requested_at, and with
    ``numbered`` the record's position in ``data``. Records repeated by retried pages stay
    repeated.
    """
    parsed = (classified.where(F.col("reason").isNull())
              .select("response_id", "requested_at", F.posexplode("_data").alias("position", "e"))
              .withColumn("r", F.from_json("e", RECORD_SCHEMA)))
    return parsed.select(*[_as_written(F.col("r")[c], c in ID_COLUMNS).alias(c) for c in FEED_COLUMNS],
                         "response_id", "requested_at", *(["position"] if numbered else []))


def response_errors(classified: DataFrame) -> DataFrame:
    """Unusable responses and whether a later usable response of the same endpoint exists."""
    usable_latest = (classified.where(F.col("reason").isNull())
                     .groupBy("endpoint").agg(F.max("requested_at").alias("_last_ok")))
    return (rejects(classified).join(usable_latest, "endpoint", "left")
            .select("response_id", "endpoint", "http_status", "reason",
                    F.coalesce(F.col("_last_ok") > F.col("requested_at"), F.lit(False))
                    .alias("recovered")))


def schema_drift(classified: DataFrame) -> DataFrame:
    """Keys and JSON value types that loan records actually carry.

    One row per key seen in any record plus every declared feed column:
    n_records having the key, and how many of those hold null, a string, a
    number, a boolean, or an object/array.
    """
    usable = classified.where(F.col("reason").isNull())
    elements = usable.select(F.explode(_elements(F.col("body"))).alias("e")).select(
        F.try_parse_json("e").alias("rec"))
    fields = elements.select(F.explode(
        F.try_variant_get("rec", "$", "map<string,variant>")).alias("key_name", "value"))
    kind = _variant_type(F.col("value"))
    seen = fields.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(kind == "VOID", 1)).alias("n_null"),
        F.count(F.when(kind == "STRING", 1)).alias("n_string"),
        F.count(F.when(kind.rlike(NUMERIC_TYPES), 1)).alias("n_number"),
        F.count(F.when(kind == "BOOLEAN", 1)).alias("n_boolean"),
        F.count(F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), 1)).alias("n_object"))
    spark = classified.sparkSession
    declared = spark.createDataFrame([(c,) for c in FEED_COLUMNS], "key_name string")
    counts = ["n_records", "n_null", "n_string", "n_number", "n_boolean", "n_object"]
    return (seen.join(declared.withColumn("declared", F.lit(True)), "key_name", "full_outer")
            .select("key_name", F.coalesce("declared", F.lit(False)).alias("declared"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))
