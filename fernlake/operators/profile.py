"""Column profiles of tables: nulls, blanks and the number of different values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fernlake.functions.text import strip_ws

# Sketches of 2^14 registers are off by 0.8 percent (standard error), small counts by nothing.
SKETCH_BITS = 14


def _value_hash(name: str, kind: T.DataType) -> Column:
    """A hash per different value; nested values are hashed by their JSON text, nulls included."""
    value = F.col(f"`{name}`")
    if isinstance(kind, (T.ArrayType, T.StructType, T.MapType)):
        text = F.to_json(value, {"ignoreNullFields": "false"})
    else:
        text = value
    return F.when(value.isNotNull(), F.xxhash64(text))


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per top-level column of ``table``, from a single aggregate without a data shuffle."""
    facts = []
    for field in table.schema.fields:
        value = F.col(f"`{field.name}`")
        blank = (strip_ws(value) == "") if isinstance(field.dataType, T.StringType) else F.lit(False)
        sketch = F.hll_sketch_agg(_value_hash(field.name, field.dataType), SKETCH_BITS)
        facts.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(value.isNull()).alias("nulls"), F.count_if(blank).alias("blanks"),
            F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("distinct_values")))
    return table.agg(F.array(*facts).alias("facts")).select(
        F.lit(name).alias("table_name"), F.inline("facts"))
