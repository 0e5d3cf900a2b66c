"""CSV export of reports and validated re-import of exported ledgers.

The dialect: a header row, NULL as an empty unquoted field, an empty
string as ``""``, quotes doubled, no trimming of outer spaces, lower-case
booleans and timestamps with microseconds and offset. Output goes to a
folder of part files, so writing stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.session import run_folder

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

# Stand-in for a quoted empty field while parsing, so that it is not
# mistaken for NULL (an unquoted empty field); mapped back to "" afterwards.
_EMPTY_MARK = "\u0000empty\u0000"
CORRUPT_COLUMN = "_corrupt_record"

#: Records in one file. As records may span lines, a file is read back by one task.
FILE_RECORDS = 250_000


def write_csv(df: DataFrame, path: str, single_file: bool = False, file_records: int = FILE_RECORDS) -> None:
    """Write ``df`` as CSV part files under ``path``; fails if ``path`` exists.

    A file holds at most ``file_records`` records, unless it is to be the only one.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").options(**WRITE_OPTIONS)
     .option("maxRecordsPerFile", 0 if single_file else file_records).csv(path))


def read_csv_checked(spark: SparkSession, paths: str | list[str],
                     schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with a declared schema, quarantining lines that do not parse.

    Returns ``(rows, quarantine)``. A line with the wrong number of fields or
    a value that does not parse as its column's type goes to ``quarantine``
    as (file_name, raw_line) instead of into ``rows``. Records may span
    lines inside quotes.

    The parsed lines are stored as Parquet in a run folder under the shared
    checkpoint root before they are split: Spark cannot evaluate the
    corrupt-record column alone from the raw files, and both outputs then
    share one parse, which also outlives a lost executor. The folder stays,
    as both outputs read it.
    """
    read_schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    options = dict(WRITE_OPTIONS)
    options.update({"emptyValue": _EMPTY_MARK, "mode": "PERMISSIVE", "multiLine": "true",
                    "columnNameOfCorruptRecord": CORRUPT_COLUMN, "enforceSchema": "true"})
    parsed = run_folder(spark, "csv-lines")
    (spark.read.options(**options).schema(read_schema)
     .csv(paths if isinstance(paths, str) else list(paths))
     .withColumn("file_name", F.input_file_name())
     .write.mode("overwrite").parquet(parsed))
    raw = spark.read.parquet(parsed)
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    fixed = [F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
             if isinstance(f.dataType, T.StringType) else F.col(f.name)
             for f in schema.fields]
    rows = raw.filter(~bad).select(*fixed)
    quarantine = raw.filter(bad).select("file_name", F.col(CORRUPT_COLUMN).alias("raw_line"))
    return rows, quarantine
