"""Read and write CSV datasets as directories of part files with identical headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, transform
from pyspark.sql.types import StructType

from touchline.functions.text import null_if_missing
from touchline.sources.folders import folder_writer
from touchline.sources.publication import replacing
from touchline.sources.tables import require_columns

# Multiline CSV files are not splittable, so file size determines the size of a read task.
_MAX_RECORDS_PER_FILE = 2_000_000
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with portable UTF-8 CSV, using minimal quoting and empty fields for nulls.

    Spark's defaults would trim values and escape quotes with a backslash. A failed write leaves
    the previous output intact.
    """
    writer = folder_writer(df).options(
        header=True,
        encoding="UTF-8",
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
        **_QUOTE_ESCAPE_OPTIONS,
    )
    with replacing(df.sparkSession, path) as staging_dir:
        writer.csv(staging_dir)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as string columns, with empty fields as null. Mismatched headers raise an error."""
    return spark.read.csv(
        path, header=True, enforceSchema=False, multiLine=True, **_QUOTE_ESCAPE_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema`, matched by header name. Missing-value tokens become null.

    Passing the schema directly to Spark would bind it by position and ignore the header.
    """
    raw_df = read_csv_text(spark, path)
    require_columns(raw_df, schema.names, path)
    values = array(*(raw_df[raw_df.columns.index(name)] for name in schema.names))
    cleaned_df = raw_df.select(transform(values, null_if_missing).alias("cells"))
    casts = [
        f"try_cast(cells[{i}] AS {f.dataType.simpleString()})"
        for i, f in enumerate(schema)
    ]
    return cleaned_df.selectExpr(*casts).toDF(*schema.names)
