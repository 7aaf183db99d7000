"""CSV files: typed positional reading, inferred reading, and the indexed export.

The indexed export mirrors a data-frame ``to_csv`` with its row index: a
header whose first name is empty, then the 0-based row position followed by
the row's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.functions.csvfields import record_values, typed_value
from starcube.operators.keys import dense_ids
from starcube.sources.csv_records import csv_records


def read_inferred_csv(spark: SparkSession, path: str, null_values: str = "") -> DataFrame:
    """Read a comma CSV taking names from the header and inferring column types."""
    return spark.read.csv(path, header=True, inferSchema=True, nullValue=null_values, escape='"')


# Null marker that never occurs in text, so an unquoted empty field is NULL
# while a quoted empty field ("") stays an empty string.
_NO_NULL_TEXT = "\u0000"


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   text_limits: dict[str, int] | None = None, multi_line: bool = False) -> DataFrame:
    """Read comma CSV files with a header, binding fields by position to ``schema``.

    Every field is read as text and converted with the strict rules of
    :func:`starcube.functions.csvfields.typed_value` (whole numbers for
    integers, plain numbers rounded half away from zero for decimals).  The
    result has the typed columns plus ``_bad``: true when the record has the
    wrong number of fields, a value that does not convert, or a text longer
    than its limit in ``text_limits``.  ``_reason`` then says which, and
    ``_fields`` holds the fields as read.  Header names are ignored.  Blank
    lines are skipped.  With ``multi_line``, quoted text may hold line breaks;
    large files are read by many tasks all the same (see
    :func:`starcube.sources.csv_records.csv_records`).
    """
    limits = text_limits or {}
    raw = _quoted_fields(spark, path, schema.names) if multi_line else _line_fields(spark, path, schema.names)
    # Values, then problems, then the rest: each step reads the columns of the one before, so nothing is converted twice.
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    typed = raw.select("*", *[typed_value(F.col(name), t).alias(f"_typed_{name}") for name, t in types.items()])
    problems = [F.when(F.col("_corrupt").isNotNull(), F.lit("wrong number of fields"))]
    for name, t in types.items():
        if t != "string":
            problems.append(F.when(F.col(name).isNotNull() & F.col(f"_typed_{name}").isNull(), F.lit(f"{name}: not {t}")))
        elif name in limits:
            problems.append(F.when(F.length(name) > F.lit(limits[name]), F.lit(f"{name}: too long")))
    judged = typed.withColumn("_reason", F.nullif(F.concat_ws("; ", *problems), F.lit("")))
    bad = F.col("_reason").isNotNull()
    return judged.select(*[F.col(f"_typed_{name}").alias(name) for name in types], bad.alias("_bad"), "_reason",
                         F.when(bad, F.array(*types)).alias("_fields"))


def _line_fields(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The text fields of records of one line each; ``_corrupt`` is set where their number is wrong."""
    as_text = T.StructType([T.StructField(name, T.StringType(), True) for name in [*names, "_corrupt"]])
    return spark.read.csv(path, header=True, schema=as_text, escape='"', enforceSchema=True, mode="PERMISSIVE",
                          columnNameOfCorruptRecord="_corrupt", nullValue=_NO_NULL_TEXT)


def _quoted_fields(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The same for records whose quoted text may hold line breaks."""
    records = csv_records(spark, path).withColumn("_values", record_values(F.col("record")))
    return records.select(*[F.get("_values", F.lit(i)).alias(name) for i, name in enumerate(names)],
                          F.when(F.size("_values") != len(names), F.col("record")).alias("_corrupt"))


def write_typed_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files with a header that :func:`read_typed_csv` reads back unchanged.

    NULL becomes an empty field and empty text a quoted one; quotes, commas,
    line breaks and outer blanks are kept.  ``path`` must not exist.
    """
    (df.write.option("maxRecordsPerFile", rows_per_file)
     .csv(path, header=True, escape='"', emptyValue='""', lineSep="\n",
          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


def write_indexed_csv(df: DataFrame, path: str, order_by: Sequence[str], single_file: bool = True) -> None:
    """Write ``df`` as CSV led by an unnamed 0-based row index in ``order_by`` order.

    NULL and NaN are written as empty fields.  With ``single_file`` the rows
    are written by one task in index order (the export is one file); without
    it every partition writes its own part file of consecutive rows.
    """
    indexed = dense_ids(df, "__row_index", order_by, start=0)
    cleaned = [
        (F.when(~F.isnan(F.col(f.name)), F.col(f.name)) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
         else F.col(f.name)).alias(f.name)
        for f in df.schema.fields if f.name not in order_by
    ]
    out = indexed.select(F.col("__row_index").alias(""), *cleaned).orderBy(F.col("").asc())
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).option("emptyValue", "").csv(path)
