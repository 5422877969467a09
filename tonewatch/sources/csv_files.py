"""Read and write headerless CSV that round-trips losslessly.

Spark's default options trim leading and trailing whitespace, split rows on embedded newlines and
truncate timestamps to milliseconds. The options here prevent all three. The one limitation is that
null and the empty string are indistinguishable: both are read back as the empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from values containing a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV is not splittable, so each file must be small enough for a single task to read.
MAX_ROWS_PER_FILE = 2_000_000
WRITE_OPTIONS = {
    **_DIALECT,
    "quoteAll": "true",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
}
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "mode": "FAILFAST"}


def export_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``df`` to ``path`` as CSV, overwriting any existing data.

    ``single_file`` is for reports small enough to inspect manually. The rows are still computed in
    parallel; only the write runs in a single task.
    """
    options = WRITE_OPTIONS
    if single_file:
        df = df.repartition(1)
        options = {**options, "maxRecordsPerFile": "0"}
    df.write.mode("overwrite").options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export or a streaming sink's committed files, applying the schema by position."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path).fillna("")
