"""CSV exports read without losing or altering a character, with broken lines set aside.

Quoted text may hold delimiters, doubled quotes and line breaks. Where a record can span lines, one
task reads a whole file; exports come in many files, which are read in parallel. Files whose records
never span lines are split between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes inside quoted text are doubled, and only a line feed ends a record.
FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n"}
LINE = "_line"


def read_export(spark: SparkSession, path: str, schema: T.StructType, keep_empty: tuple[str, ...] = (), by_name: bool = False,
                null_text: str = "", multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """The rows of all files under ``path``, typed by ``schema``, and the broken ones as ``line``.

    Columns go by their order, whatever the header says, or with ``by_name`` by the header, which
    must then be the same in all files and name every column of ``schema``. An empty field is null,
    except in the text columns ``keep_empty``, and so is a field that reads ``null_text``. Lines with
    too few or too many fields, and those with a field that doesn't fit its type, are broken.
    ``multi_line`` tells whether quoted text may hold line breaks.
    """
    names = spark.read.options(multiLine=multi_line, **FORMAT).csv(path).columns if by_name else schema.names
    if missing := set(schema.names) - set(names):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    text = T.StructType([*(T.StructField(name, T.StringType()) for name in names), T.StructField(LINE, T.StringType())])
    raw = spark.read.schema(text).options(multiLine=multi_line, columnNameOfCorruptRecord=LINE, enforceSchema=not by_name, **FORMAT).csv(path)
    given = {field.name: F.nullif(F.col(field.name), F.lit(null_text)) for field in schema}
    typed = {field.name: given[field.name].try_cast(field.dataType) for field in schema}
    unfit = F.lit(False)
    for name, value in typed.items():
        unfit |= given[name].isNotNull() & value.isNull()
    broken = F.col(LINE).isNotNull() | unfit
    rows = raw.where(~broken).select(*[(F.coalesce(value, F.lit("")) if name in keep_empty else value).alias(name) for name, value in typed.items()])
    whole = F.to_csv(F.struct(*names), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return rows, raw.where(broken).select(F.coalesce(LINE, whole).alias("line"))
