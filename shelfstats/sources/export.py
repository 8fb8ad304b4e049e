"""CSV export of the final dataset and its typed reload.

CSV cannot hold maps, so maps are written as JSON object text and parsed
back with ``from_json``; geometry stays WKT text and ZIPs stay text, so
leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; maps become JSON object text."""
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, MapType) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def import_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with the declared ``schema``.

    Every column is read as text first (a CSV schema binds by position), then
    converted: maps with ``from_json``, everything else with a cast.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.options(**_CSV_OPTIONS, multiLine="true").schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, MapType):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
