"""Sinks: delimited text, a single ordered CSV file, JSON lines and text lines.

All writers replace earlier output at the target unless told otherwise. CSV is
written with doubled-quote escaping and without trimming, so commas, quotes,
newlines and outer spaces read back unchanged; arrays are joined with commas
first, since CSV has no array type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def flatten_arrays(df: DataFrame, sep: str = ",") -> DataFrame:
    """Render array columns as ``sep``-joined strings; other columns unchanged."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            element = field.dataType.elementType
            col = F.col(field.name)
            if isinstance(element, T.StructType):
                names = [f.name for f in element.fields]
                col = F.transform(col, lambda s: F.concat_ws(
                    ":", *[s[n].cast("string") for n in names]))
            else:
                col = col.cast("array<string>")
            cols.append(F.array_join(col, sep).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite",
                    header: bool = False, sep: str = ",") -> None:
    """Write rows as delimited text part files in folder ``path``."""
    (flatten_arrays(df).write.mode(mode).options(**CSV_OPTIONS)
        .option("header", str(header).lower()).option("sep", sep).csv(path))


def write_single_csv(df: DataFrame, path: str, order_by: list[str],
                     mode: str = "overwrite") -> None:
    """Write one CSV file with a header, globally ordered by ``order_by``.

    One task writes every row, so this is for exports that must be a single
    file. That task also sorts them, spilling to disk as needed.
    """
    (flatten_arrays(df).repartition(1).sortWithinPartitions(*order_by)
        .write.mode(mode).options(**CSV_OPTIONS).option("header", "true").csv(path))


def default_output_name(input_path: str, suffix: str = "_cleaned") -> str:
    """The input's name with ``suffix`` before its extension, beside the input."""
    base, ext = os.path.splitext(input_path.rstrip("/"))
    return f"{base}{suffix}{ext or '.csv'}"


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines part files; arrays and structs are kept as JSON."""
    df.write.mode(mode).json(path)


def write_text_lines(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Write one text line per row, fields joined with ``sep``.

    Nulls are written as empty fields so later fields never shift.
    """
    flat = flatten_arrays(df)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in flat.columns]
    flat.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)
