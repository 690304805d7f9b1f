"""Price lists delivered as quoted CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's reader compares quoted empty fields with its null marker, which is
# also the empty string, so "" would come back as null.  Quoted empties are
# read as this marker instead and turned back into empty text.
_QUOTED_EMPTY = "\u0000"


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every CSV file under ``path`` with its header, all columns as text.

    Quote and escape are both ``"``, so a doubled quote inside a quoted field
    is one literal quote; quoted fields may span lines.  An unquoted empty
    field is null and ``""`` is empty text; leading and trailing spaces are
    kept.  Without a schema the column names come from the header and no
    types are inferred.
    """
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", _QUOTED_EMPTY)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
