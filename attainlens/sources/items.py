"""Type-tagged JSON items, the layout a key-value store exchanges.

Every attribute value is tagged: a number as ``{"N": "<decimal text>"}``, a
string as ``{"S": ...}``, a struct as ``{"M": {field: tagged}}``, a list as
``{"L": [tagged, ...]}`` and a missing value as ``{"NULL": true}``.  Both
directions are schema-driven column expressions, built once per schema on
the driver and evaluated on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _number_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Shortest round-trip text of the double ("0.1", "1.0E-5").
        return c.cast("double").cast("string")
    return c.cast("string")


def _json_string(c: Column) -> Column:
    """``c`` as a quoted, escaped JSON string literal."""
    wrapped = F.to_json(F.struct(c.alias("v")))  # {"v":"..."}
    return wrapped.substr(F.lit(6), F.length(wrapped) - 6)


def _tag(c: Column, dtype: T.DataType) -> Column:
    """JSON text of the tagged value of ``c``."""
    null = F.lit('{"NULL":true}')
    if isinstance(dtype, _NUMERIC):
        body = F.concat(F.lit('{"N":"'), _number_text(c, dtype), F.lit('"}'))
        return F.when(c.isNull(), null).otherwise(body)
    if isinstance(dtype, T.StringType):
        body = F.concat(F.lit('{"S":'), _json_string(c), F.lit("}"))
        return F.when(c.isNull(), null).otherwise(body)
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNull(), null).otherwise(
            F.concat(F.lit('{"BOOL":'), F.when(c, F.lit("true")).otherwise(F.lit("false")), F.lit("}")))
    if isinstance(dtype, T.StructType):
        parts = []
        for i, f in enumerate(dtype.fields):
            parts += ([F.lit(",")] if i else []) + [
                _json_string(F.lit(f.name)), F.lit(":"), _tag(c.getField(f.name), f.dataType)]
        return F.when(c.isNull(), null).otherwise(F.concat(F.lit('{"M":{'), *parts, F.lit("}}")))
    if isinstance(dtype, T.ArrayType):
        elems = F.transform(c, lambda x: _tag(x, dtype.elementType))
        return F.when(c.isNull(), null).otherwise(
            F.concat(F.lit('{"L":['), F.array_join(elems, ","), F.lit("]}")))
    raise TypeError(f"no item tag for {dtype}")


def encode_items(df: DataFrame, attributes: list[str] | None = None) -> Column:
    """One JSON object per row with a tagged entry per attribute."""
    names = attributes or df.columns
    parts = []
    for i, name in enumerate(names):
        dtype = df.schema[name].dataType
        parts += ([F.lit(",")] if i else []) + [
            F.lit('"' + name.replace('"', '\\"') + '":'), _tag(F.col(f"`{name}`"), dtype)]
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def _item_schema(dtype: T.DataType) -> T.DataType:
    """The JSON shape of a tagged value of ``dtype``."""
    if isinstance(dtype, _NUMERIC):
        return T.StructType([T.StructField("N", T.StringType())])
    if isinstance(dtype, T.StringType):
        return T.StructType([T.StructField("S", T.StringType())])
    if isinstance(dtype, T.BooleanType):
        return T.StructType([T.StructField("BOOL", T.BooleanType())])
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField("M", T.StructType(
            [T.StructField(f.name, _item_schema(f.dataType)) for f in dtype.fields]))])
    if isinstance(dtype, T.ArrayType):
        return T.StructType([T.StructField("L", T.ArrayType(_item_schema(dtype.elementType)))])
    raise TypeError(f"no item tag for {dtype}")


def _untag(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, _NUMERIC):
        return c.getField("N").cast(dtype)
    if isinstance(dtype, T.StringType):
        return c.getField("S")
    if isinstance(dtype, T.BooleanType):
        return c.getField("BOOL")
    if isinstance(dtype, T.StructType):
        m = c.getField("M")
        return F.when(m.isNotNull(), F.struct(*[_untag(m.getField(f.name), f.dataType).alias(f.name)
                                               for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c.getField("L"), lambda x: _untag(x, dtype.elementType))
    raise TypeError(f"no item tag for {dtype}")


def decode_items(items: DataFrame, schema: T.StructType, column: str = "item") -> DataFrame:
    """Typed columns from tagged JSON items, for the given target schema."""
    shape = T.StructType([T.StructField(f.name, _item_schema(f.dataType)) for f in schema.fields])
    parsed = items.select(F.from_json(column, shape).alias("_i"))
    return parsed.select(*[_untag(F.col("_i").getField(f.name), f.dataType).alias(f.name)
                           for f in schema.fields])
