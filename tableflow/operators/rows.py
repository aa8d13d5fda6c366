"""Row-level operators: binding to a record type, and clean column names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Bind ``df`` to a record type by column name.

    Fails at once if a field is missing, and at run time if a required
    (``NOT NULL``) field holds a null. Other columns are dropped; the output has
    exactly the record's fields, in its order and types.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    missing = [f.name for f in struct.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing fields for record type: {missing}")
    cols = []
    for f in struct.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in required field {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def clean_names(df: DataFrame) -> DataFrame:
    """Rename columns to their letters and digits, so that no name needs quoting: ``Unit Price`` becomes ``UnitPrice``.

    Fails if two names become one, or one has none of them.
    """
    names = [re.sub(r"[\W_]+", "", name) for name in df.columns]
    if len(set(names)) < len(names) or "" in names:
        raise ValueError(f"column names are not distinct without other characters: {df.columns}")
    return df.toDF(*names)
