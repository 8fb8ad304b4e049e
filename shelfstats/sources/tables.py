"""Readers for the raw tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Each reader applies the table's declared schema, so column types never depend
on inference and unread nested fields are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstats.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None):
    """Read raw table ``name`` as a stream of landed files.

    The glob lets a landed single file as well as a folder of files feed the
    stream; every new file is picked up once.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(folder, name) + "*")


def read_landing(spark: SparkSession, path: str, name: str, max_files: int | None = None):
    """Stream the Parquet files that land in folder ``path`` as table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# Text that CSV exports use for a missing value.
DEFAULT_NA_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")


def _has_long_records(spark: SparkSession, path: str) -> bool:
    """Whether a CSV record may run over several lines.

    Quotes come in pairs, so a line that begins or ends inside a quoted field leaves
    an odd number on some line.  Lines of nothing but blanks count too, since they are
    rows only to a reader of whole files.
    """
    from pyspark.sql import functions as F

    line = F.col("value")
    odd = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    return not spark.read.text(path).where(odd | line.rlike(r"^[\x00-\x20]+$")).isEmpty()


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema,
    na_tokens=DEFAULT_NA_TOKENS,
    header_names: dict[str, str] | None = None,
) -> DataFrame:
    """Read a header CSV into ``schema``, binding columns by name in any case.

    Quoted fields may hold commas, quotes and line breaks.  Large files are read by
    many tasks unless a record runs over several lines; then each file is read by
    one, so such tables should come as a folder of files.  Every column is read as
    text (ids keep their leading zeros), missing-value
    tokens become null and the rest is cast with ``try_cast``, so a bad value
    becomes null instead of failing the job.  ``header_names`` maps schema
    names to differently spelled headers (``{"product_id": "Product ID"}``).
    A missing path yields an empty table.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    from shelfstats.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    raw = spark.read.options(header="true", quote='"', escape='"', multiLine=_has_long_records(spark, path)).csv(path)
    header_names, headers = header_names or {}, {c.lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        source = headers.get(header_names.get(field.name, field.name).lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.when(~F.col(f"`{source}`").isin(*na_tokens), F.col(f"`{source}`"))
        value = text if isinstance(field.dataType, StringType) else text.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """A line-per-key text log (such as searched ZIPs) as a ``line`` column;
    an absent log is empty."""
    from shelfstats.session import path_exists
    from shelfstats.sources.schemas import SEARCHED_ZIPS

    if not path_exists(spark, path):
        return spark.createDataFrame([], SEARCHED_ZIPS)
    return spark.read.text(path).withColumnRenamed("value", "line")


def append_keys(keys: DataFrame, path: str, column: str = "zip_code") -> None:
    """Append keys to a line-per-key text log."""
    keys.select(keys[column].cast("string").alias("value")).write.mode("append").text(path)


def read_json_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Landed JSON-lines responses (or records) of table ``name`` with its
    declared schema; fields the schema does not name are never parsed."""
    return spark.read.schema(TABLE_SCHEMAS[name]).json(path)


def read_census_export(spark: SparkSession, path: str) -> DataFrame:
    """A survey export CSV (headers such as GEO_ID, NAME, B01003_001E) as the
    census_estimates table, all text; the label row is kept here and skipped
    by ``operators.census.census_counts``."""
    schema = TABLE_SCHEMAS["census_estimates"]
    headers = {f.name: f.name.upper() for f in schema.fields}
    return read_csv_table(spark, path, schema, na_tokens=(), header_names=headers)
