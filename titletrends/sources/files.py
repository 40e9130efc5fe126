"""JSON and CSV round trips for landed records and flat tables.

JSON envelopes group the hits of one landed page under ``results``, the shape
a search API returns, in files partitioned by landing run. A page is one
document, so no task ever assembles a whole landing.
CSV keeps titles exactly: quotes are escaped by doubling, values may span
lines, and surrounding white space is not trimmed on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

HIT_FIELDS = schemas.CORE_HITS.fieldNames()

ENVELOPE = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("results", T.ArrayType(schemas.CORE_HITS)),
])


def write_hit_envelopes(hits_with_landing: DataFrame, path: str) -> None:
    """Write ``{landing_id, page_id, results: [hit, ...]}`` JSON lines.

    Nulls are written explicitly, so a null field, a missing struct and an
    empty string or array all read back as they were.
    """
    envelopes = hits_with_landing.groupBy("landing_id", "page_id").agg(
        F.collect_list(F.struct(*HIT_FIELDS)).alias("results"))
    envelopes.write.mode("errorifexists").option("ignoreNullFields", "false") \
        .partitionBy("landing_id").json(path)


def read_hit_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes back with an explicit schema, one row per hit."""
    docs = spark.read.schema(ENVELOPE).option("mode", "FAILFAST").json(path)
    return docs.select("landing_id", F.inline("results"))


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a flat table as CSV files with a header row and no index column."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
