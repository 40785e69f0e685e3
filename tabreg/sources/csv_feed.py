"""Comma-separated export files of sales: typed reads with missing-value tokens and rejects.

Files are read by Spark's CSV reader with every column as text, so the parse
is distributed over files and splits; the reader marks a line whose field
count differs from the schema as malformed, and keeps its text in a
corrupt-record column.  Missing-value tokens then become NULL and each field is checked
against its declared type with a pattern before it is cast, because a plain
cast accepts text that is not a number (``'1d'`` casts to 1.0).  A line with a
wrong field count or a value that does not fit its type goes to the rejects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts read as missing values (the default missing-value tokens of pandas' CSV reader).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Texts read as booleans.
TRUE_TEXTS = ("True",)
FALSE_TEXTS = ("False",)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The declared layout of a sales export file.
SALE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("MSSubClass", T.LongType()),
        T.StructField("LotFrontage", T.DoubleType()),
        T.StructField("LotArea", T.LongType()),
        T.StructField("Neighborhood", T.StringType()),
        T.StructField("BldgType", T.StringType()),
        T.StructField("HouseStyle", T.StringType()),
        T.StructField("RoofStyle", T.StringType()),
        T.StructField("OverallQual", T.LongType()),
        T.StructField("YearBuilt", T.LongType()),
        T.StructField("TotalBsmtSF", T.DoubleType()),
        T.StructField("GrLivArea", T.LongType()),
        T.StructField("GarageArea", T.DoubleType()),
        T.StructField("CentralAir", T.BooleanType()),
        T.StructField("SaleDate", T.StringType()),
        T.StructField("Remarks", T.StringType()),
        T.StructField("SalePrice", T.DoubleType()),
    ]
)

_MALFORMED = "_malformed_line"
# A text that never occurs in a file, so that empty fields read as '' and absent ones as NULL.
_NEVER = "\u0000\u0001never\u0001\u0000"


def _text_reader(spark: SparkSession, names: list[str]):
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField(_MALFORMED, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NEVER)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _MALFORMED)
        .option("recursiveFileLookup", True)
    ), schema


def read_text_fields(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Every data line of the files below ``folder`` as text fields, with its file path.

    The header line of each file is skipped, as are empty lines.
    """
    reader, _ = _text_reader(spark, names)
    return reader.csv(folder).withColumn("_file", F.col("_metadata.file_path"))


def stream_text_fields(spark: SparkSession, folder: str, names: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """As :func:`read_text_fields`, as a file stream over files landing in ``folder``."""
    _, schema = _text_reader(spark, names)
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NEVER)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _MALFORMED)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder).withColumn("_file", F.col("_metadata.file_path"))


def missing_as_null(c: Column) -> Column:
    return F.when(c.isin(*NA_TOKENS), F.lit(None)).otherwise(c)


def _fits(c: Column, dtype: T.DataType) -> Column:
    """True when the (token-free) text ``c`` is NULL or reads as ``dtype``."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, T.IntegralType):
        ok = c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        ok = c.rlike(DECIMAL_PATTERN)
    elif isinstance(dtype, T.BooleanType):
        ok = c.isin(*TRUE_TEXTS, *FALSE_TEXTS)
    else:
        ok = c.try_cast(dtype.simpleString()).isNotNull()
    return c.isNull() | ok


def _typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isin(*TRUE_TEXTS), F.lit(True)).when(c.isin(*FALSE_TEXTS), F.lit(False))
    return c.try_cast(dtype.simpleString())


def apply_schema(fields: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Type the text fields: ``(typed rows, rejects)``.

    Rejects keep the raw text fields, the file path and the reason:
    ``field_count`` or ``type:<column>`` for the first field that does not fit.
    """
    names = [f.name for f in schema.fields]
    clean = fields.select(
        *[missing_as_null(F.col(f"`{n}`")).alias(n) for n in names],
        F.col(_MALFORMED).isNotNull().alias("_bad_count"),
        "_file",
    )
    reason = F.when(F.col("_bad_count"), F.lit("field_count"))
    for f in schema.fields:
        reason = reason.when(~_fits(F.col(f"`{f.name}`"), f.dataType), F.lit(f"type:{f.name}"))
    checked = clean.withColumn("_reason", reason)
    typed = checked.where(F.col("_reason").isNull()).select(
        *[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields]
    )
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        F.col("_file").alias("file"), F.col("_reason").alias("reason"), *[F.col(f"`{n}`") for n in names]
    )
    return typed, rejects


@dataclass
class FeedRead:
    typed: DataFrame
    rejects: DataFrame


def read_feed(spark: SparkSession, folder: str, schema: T.StructType = SALE_FEED_SCHEMA) -> FeedRead:
    """Read the export files below ``folder`` with the declared ``schema``."""
    fields = read_text_fields(spark, folder, [f.name for f in schema.fields])
    typed, rejects = apply_schema(fields, schema)
    return FeedRead(typed, rejects)


def header_names(spark: SparkSession, folder: str) -> list[str]:
    """Column names from the header line of the files below ``folder``."""
    return spark.read.option("header", True).option("recursiveFileLookup", True).csv(folder).columns


def infer_schema(fields: DataFrame, names: list[str]) -> T.StructType:
    """Types of text columns: bigint, double, boolean or string, in one aggregate pass.

    A column is bigint when every field is an integer and none is missing;
    double when every present field is a decimal number (also integers with
    gaps, and columns with no values at all); boolean when every present field
    is True or False; otherwise string.
    """
    aggs = []
    for i, n in enumerate(names):
        c = missing_as_null(F.col(f"`{n}`"))
        aggs += [
            F.count(c).alias(f"p{i}"),
            F.count_if(c.isNull()).alias(f"z{i}"),
            F.count_if(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()).alias(f"i{i}"),
            F.count_if(c.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
            F.count_if(c.isin(*TRUE_TEXTS, *FALSE_TEXTS)).alias(f"b{i}"),
        ]
    row = fields.agg(*aggs).first()
    out = []
    for i, n in enumerate(names):
        present, nulls = row[f"p{i}"], row[f"z{i}"]
        if present == 0:
            dtype = T.DoubleType()
        elif row[f"i{i}"] == present and nulls == 0:
            dtype = T.LongType()
        elif row[f"d{i}"] == present:
            dtype = T.DoubleType()
        elif row[f"b{i}"] == present:
            dtype = T.BooleanType()
        else:
            dtype = T.StringType()
        out.append(T.StructField(n, dtype))
    return T.StructType(out)


@dataclass
class ScanResult:
    typed: DataFrame
    schema: T.StructType
    schema_table: DataFrame


def csv_scan(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> ScanResult:
    """Read export files: the typed rows and the schema table ``(position, column, spark_type)``.

    Without ``schema`` the types are inferred (one extra aggregate pass); with
    it the inference is skipped and values that do not fit become NULL.
    """
    names = [f.name for f in schema.fields] if schema is not None else header_names(spark, folder)
    fields = read_text_fields(spark, folder, names)
    schema = schema if schema is not None else infer_schema(fields, names)
    typed = fields.select(
        *[
            F.when(_fits(missing_as_null(F.col(f"`{f.name}`")), f.dataType), _typed(missing_as_null(F.col(f"`{f.name}`")), f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
    table = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)],
        "position int, column string, spark_type string",
    )
    return ScanResult(typed, schema, table)


def feed_duplicates(typed: DataFrame, key: str = "Id") -> DataFrame:
    """Keys found on two or more data lines: lines carrying them and distinct rows among those lines.

    Lines are first grouped by their whole content (spreading a hot key over
    many tasks), then counted per key with a map-side partial aggregate.
    """
    per_row = typed.where(F.col(key).isNotNull()).groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("_lines"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_lines").cast("bigint").alias("n_lines"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )
    return per_key.where(F.col("n_lines") >= 2)
