"""Dated CSV extracts and their reload.

The daily job hands the fact extract and the required-level extract between
stages as dated CSV files with a header.  ``write_extract`` replaces one
date's extract; ``read_fact_extract`` reloads an extract that may have been
appended to once per class (so header lines repeat inside it), carries an
unnamed index column, and spells ids as ``123`` or ``123.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attainlens.functions.ids import canonical_id
from attainlens.schemas import FACT_SCHEMA

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def extract_path(base_dir: str, name: str, day_key: int | str) -> str:
    return f"{base_dir.rstrip('/')}/{name}_{day_key}"


def write_extract(df: DataFrame, base_dir: str, name: str, day_key: int | str,
                  order: list[Column] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as the dated CSV extract ``<name>_<yyyyMMdd>``: replacing
    it (``mode='overwrite'``) or adding files to it (``mode='append'``)."""
    path = extract_path(base_dir, name, day_key)
    out = df.orderBy(*order) if order else df
    (out.write.mode(mode)
     .option("header", True)
     .option("timestampNTZFormat", CSV_TIME_FORMAT)
     .option("timestampFormat", CSV_TIME_FORMAT)
     .csv(path))
    return path


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return canonical_id(text)
    if isinstance(dtype, T.IntegerType):
        return canonical_id(text).try_cast("int")
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text.isNull() | (F.trim(text) == ""), F.lit(None).cast("timestamp_ntz")) \
            .otherwise(F.try_to_timestamp(text, F.lit(CSV_TIME_FORMAT)).cast("timestamp_ntz"))
    return text


def read_fact_extract(spark: SparkSession, path: str,
                      schema: T.StructType = FACT_SCHEMA, index_column: bool = True) -> DataFrame:
    """Reload a fact extract with a declared schema.

    Header lines found anywhere are dropped, the leading index column is
    dropped, ids become bigint (a whole-number decimal is accepted) and empty
    fields become null.
    """
    names = (["_index"] if index_column else []) + [f.name for f in schema.fields]
    raw_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (spark.read.schema(raw_schema)
           .option("header", False)
           .option("mode", "PERMISSIVE")
           .csv(path))
    first = schema.fields[0].name
    body = raw.where(~F.col(first).eqNullSafe(F.lit(first)))
    cols = []
    for f in schema.fields:
        text = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        else:
            cols.append(_typed(text, f.dataType).cast(f.dataType).alias(f.name))
    return body.select(*cols)
