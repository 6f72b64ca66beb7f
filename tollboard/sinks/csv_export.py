"""The raw records as a downloadable headed CSV, and reading such CSV files back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollboard.schema import DEATH_RECORD_FIELDS, MISSING_TOKENS

# ISO-8601 with microseconds and the UTC offset, e.g. 2015-01-05T00:26:21.000000Z.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Records in one part file: about 40 MB of death records.
FILE_RECORDS = 250_000


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files in the folder ``path``, replacing its content.

    Fields holding commas, quotes or line breaks are double-quoted with quotes doubled, null
    is an empty field, and leading or trailing spaces are kept. Each task writes its own part
    files, so the export is as parallel as the table. They hold ``FILE_RECORDS`` records at most:
    a file with quoted line breaks is read by one task, however large it is.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("maxRecordsPerFile", FILE_RECORDS)
        .csv(path)
    )


def read_csv_records(
    spark: SparkSession,
    path: str,
    fields: Sequence[tuple[str, T.DataType]] = DEATH_RECORD_FIELDS,
    tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read headed CSV files, bind columns by header name and cast them to declared types.

    Every column is read as text, missing-value tokens become null, then each declared column
    is cast by name. The files of a folder must share one header, as the parts of an export do; for
    files with headers of their own see ``sources.csv_files``. ``multi_line``
    keeps quoted line breaks inside their field; it reads each file in one task, which suits
    the part files of an export.
    """
    text = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    out = []
    for name, dtype in fields:
        c = F.col(name)
        v = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
        out.append(v.cast(dtype).alias(name))
    return text.select(*out)
