"""Pipe-delimited text export of the predictions table, readable back into identical rows.

Values holding the separator, double quotes, carriage returns or newlines are quoted (quotes
doubled inside) and white space is kept as it is. Empty strings are written as ``""`` and NULLs
as ``\\N``, so the two stay apart when read back; a text that itself reads ``\\N`` gets one more
backslash, which reading takes off again. Time stamps are written in whole seconds.
Reading back uses the same options with the declared schema and multi-line records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def _replace_in_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: F.regexp_replace(name, pattern, replacement) for name in texts})


def write_delimited(df: DataFrame, path: str) -> str:
    _replace_in_text(df, r"^(\\+N)$", r"\\$1").write.mode("overwrite").options(**OPTIONS).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    read_opts = {k: v for k, v in OPTIONS.items() if k != "lineSep"}
    read_opts["emptyValue"] = ""
    rows = (
        spark.read.schema(schema).options(**read_opts).option("multiLine", "true")
        .option("mode", "FAILFAST").csv(path)
    )
    return _replace_in_text(rows, r"^\\(\\+N)$", "$1")
