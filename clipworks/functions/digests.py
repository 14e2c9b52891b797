"""Row-level hashing for detecting changes to a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _null_safe_hash_input(value: Column, kind: DataType) -> Column:
    """Add null flags and array lengths to a value, since Spark's hashes ignore nulls and array boundaries."""
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _null_safe_hash_input(F.map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        return F.struct(
            value.isNull(),
            F.size(value),
            F.transform(value, lambda x: _null_safe_hash_input(x, kind.elementType)),
        )
    if isinstance(kind, StructType):
        return F.struct(
            value.isNull(),
            *(
                _null_safe_hash_input(value[field.name], field.dataType)
                for field in kind
            ),
        )
    return F.struct(value.isNull(), value)


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns that is sensitive to null positions and array boundaries."""
    columns = (F.col("`" + name.replace("`", "``") + "`") for name in df.columns)
    return F.xxhash64(
        *map(_null_safe_hash_input, columns, (field.dataType for field in df.schema))
    )
