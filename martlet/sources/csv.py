"""CSV files in the dialect the catalog arrives in.

Writing: a header row, no index column, fields holding commas, quotes or
line breaks quoted, inner quotes doubled, no trimming of spaces.  Each
partition becomes one part file, so a multi-line file set is still read in
parallel (a single multi-line CSV file can only be read by one task).

Reading comes in two flavours:

* ``read_csv`` follows the pandas CSV reader: a field equal to one of its
  missing-value tokens becomes null, and column types are inferred after
  the tokens are removed, so a numeric column with ``NA`` gaps stays numeric.
* ``read_csv_exact`` reads what ``write_csv`` wrote back unchanged under a
  declared schema: only an unquoted empty field is null, while ``""`` is
  the empty string and text such as ``NA`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values the pandas CSV reader treats as missing by default.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_DIALECT = {"header": "true", "quote": '"', "escape": '"'}
# Marks a quoted empty field while reading, so it is not confused with a gap.
_EMPTY_MARK = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at a new ``path`` (one file per partition)."""
    (
        df.write.mode("errorifexists")
        .options(**_DIALECT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def _string_reader(spark: SparkSession, multiline: bool):
    return (
        spark.read.options(**_DIALECT)
        .option("multiLine", str(multiline).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
    )


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read a folder written by ``write_csv`` back to the same values."""
    strings = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        _string_reader(spark, multiline)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .schema(strings)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def _null_tokens(raw: DataFrame, tokens: tuple[str, ...]) -> DataFrame:
    return raw.select(
        *[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) for c in raw.columns]
    )


def infer_types(df: DataFrame) -> dict[str, T.DataType]:
    """Pick bigint, double or string per text column with one aggregate over the data.

    A column whose present values all parse as integers is ``bigint``; as
    numbers, ``double``; otherwise, or when it has no values, ``string``.
    """
    aggs = []
    for c in df.columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.count(F.expr(f"try_cast(`{c}` AS BIGINT)")).alias(f"{c}__long"),
            F.count(F.expr(f"try_cast(`{c}` AS DOUBLE)")).alias(f"{c}__double"),
        ]
    stats = df.agg(*aggs).first()
    types: dict[str, T.DataType] = {}
    for c in df.columns:
        n = stats[f"{c}__n"]
        if n and stats[f"{c}__long"] == n:
            types[c] = T.LongType()
        elif n and stats[f"{c}__double"] == n:
            types[c] = T.DoubleType()
        else:
            types[c] = T.StringType()
    return types


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read a headed CSV folder the way the pandas CSV reader does.

    Missing-value tokens become null first; then the declared ``schema`` is
    applied, or, without one, each column's type is inferred from the
    remaining values.
    """
    if schema is not None:
        strings = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        raw = _string_reader(spark, multiline).option("nullValue", "").schema(strings).csv(path)
        clean = _null_tokens(raw, tokens)
        return clean.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    raw = _string_reader(spark, multiline).option("nullValue", "").csv(path)
    clean = _null_tokens(raw, tokens)
    types = infer_types(clean)
    return clean.select(*[F.col(c).cast(types[c]).alias(c) for c in clean.columns])
