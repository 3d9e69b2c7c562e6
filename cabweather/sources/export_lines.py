"""Raw CSV export files, delivered as one row per text line, parsed into
typed trip rows with Spark's own string functions.

Each file's first line is its header and names the columns in any order
(a leading byte-order mark is ignored).  Data lines split on commas
outside double quotes; inside quotes a backslash escapes the next
character, and an unclosed quote runs to the end of the line.  Values are
aligned to the trip schema by header name, so files whose headers were
reordered, extended or shortened all load correctly.  A line that does not
convert is kept aside with its reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabweather.schemas import EXTRACT_FIELDS
from cabweather.sources.storage import stored_once

# One CSV field: runs of characters other than comma and quote, and quoted
# sections whose backslash escapes hide quotes and commas.
_FIELD = r'(?:[^,"]++|"(?:[^"\\]++|\\.|\\$)*+(?:"|$))*+'
_SPLIT = ',(' + _FIELD + ')'
_CLOSED = r'^"((?:[^"\\]|\\.)*)"$'
_OPENED = r'^"(.*)$'
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"

BOM = "﻿"


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still in place.

    A comma put before the line gives every field one, also an empty first field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_SPLIT), 1)


def field_value(raw: Column) -> Column:
    """A field's value: outer quotes removed, escapes resolved, empty as null."""
    closed = F.regexp_extract(raw, _CLOSED, 1)
    opened = F.regexp_extract(raw, _OPENED, 1)
    inner = F.when(raw.rlike(_CLOSED), closed).otherwise(opened)
    unquoted = F.regexp_replace(inner, r"\\(.)", "$1")
    return (F.when(raw == "", F.lit(None).cast("string"))
            .when(raw.startswith('"'), unquoted)
            .otherwise(raw))


def _convert(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """The typed value and whether the text converts (null text converts)."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        typed = F.when(value.rlike(_WHOLE), value).try_cast(dtype)
    elif isinstance(dtype, T.DoubleType):
        typed = F.when(value.rlike(_DECIMAL), value).try_cast(dtype)
    elif isinstance(dtype, T.TimestampNTZType):
        typed = F.when(value.rlike(_STAMP), F.substring(value, 1, 19)).try_cast(dtype)
    else:
        return value, F.lit(True)
    return typed, value.isNull() | typed.isNotNull()


def headers(lines: DataFrame) -> DataFrame:
    """Per file, its field count and the 1-based position of each trip
    column in its header (0 when the header lacks it)."""
    first = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(F.col("line"), "^" + BOM, "")
    names = F.transform(split_fields(text), lambda f: F.trim(field_value(f)))
    out = first.select("file_name", names.alias("_header"))
    positions = [F.array_position("_header", name).cast("int").alias(f"_p_{name}")
                 for name, _ in EXTRACT_FIELDS]
    return out.select("file_name", F.size("_header").alias("_width"), *positions)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its typed trip values, ``_reason``
    (null for a good line) and the original text.

    The headers, one row per file, are stored first.  Their size then lets Spark
    broadcast them, so the lines are not shuffled.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    # The header scan reads only first lines: Parquet statistics on line_no
    # skip every other row group.
    joined = data.join(stored_once(headers(lines), "export-headers"), "file_name", "left")
    fields = F.transform(split_fields(F.col("line")), field_value)
    joined = joined.select("*", fields.alias("_values"))
    count_ok = (F.size("_values") == F.coalesce(F.col("_width"), F.lit(-1))).alias("_count_ok")
    texts = [F.when(F.col(f"_p_{name}") > 0, F.try_element_at("_values", F.col(f"_p_{name}")))
             .alias(f"_t_{name}") for name, _ in EXTRACT_FIELDS]
    values = joined.select("file_name", "line_no", "line", count_ok, *texts)
    typed_cols, ok_cols = [], []
    for name, dtype in EXTRACT_FIELDS:
        typed, ok = _convert(F.col(f"_t_{name}"), dtype)
        typed_cols.append(typed.alias(name))
        ok_cols.append(ok)
    all_ok = ok_cols[0]
    for ok in ok_cols[1:]:
        all_ok = all_ok & ok
    reason = (F.when(~F.col("_count_ok"), F.lit("field_count"))
              .when(~all_ok, F.lit("bad_value")))
    return values.select("file_name", "line_no", "line", *typed_cols, reason.alias("_reason"))


def _emit_when(parsed: DataFrame, keep, cols: list) -> DataFrame:
    """Rows of ``parsed`` for which ``keep`` holds, as ``cols``.

    Emitted through a generator rather than a filter, so the optimizer does
    not push the condition below the parsing and parse every line again
    for each field the condition reads.
    """
    packed = F.struct(*cols)
    return parsed.select(F.inline(F.when(keep, F.array(packed))))


def good_rows(parsed: DataFrame) -> DataFrame:
    """Lines that became typed trip rows, with their file and line number."""
    names = [n for n, _ in EXTRACT_FIELDS]
    return _emit_when(parsed, F.col("_reason").isNull(), ["file_name", "line_no", *names])


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: file, line number, the text as delivered, reason."""
    return _emit_when(parsed, F.col("_reason").isNotNull(),
                      ["file_name", "line_no", "line", F.col("_reason").alias("reason")])


def named_fields(lines: DataFrame) -> DataFrame:
    """``file_name``, ``names`` and ``values`` of every data line whose field count fits its
    file's header.  Names are taken as they stand in the header."""
    header = lines.where(F.col("line_no") == 1).select("file_name", F.transform(split_fields(
        F.regexp_replace("line", "^" + BOM, "")), lambda f: F.coalesce(field_value(f), F.lit(""))).alias("names"))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", F.transform(split_fields(F.col("line")), field_value).alias("values"))
    return header.join(data, "file_name", "left").select("file_name", "names", F.when(
        F.size("names") == F.size("values"), F.col("values")).alias("values"))


def column_types(fields: DataFrame) -> DataFrame:
    """Per column name, the files that have it, its filled fields and the narrowest of
    ``bigint``, ``double`` and ``string`` that holds all of them; null without any."""
    cells = fields.select("file_name", F.explode(F.arrays_zip("names", F.coalesce(
        "values", F.array().cast("array<string>")).alias("values"))).alias("cell")).select(
        "file_name", F.col("cell.names").alias("column_name"), F.nullif(F.col("cell.values"), F.lit("")).alias("v"))
    whole = F.when(F.col("v").rlike(_WHOLE), F.col("v")).try_cast("bigint").isNotNull()
    by_file = cells.groupBy("column_name", "file_name").agg(
        F.count("v").alias("filled"), F.count_if(whole).alias("wholes"), F.count_if(F.col("v").rlike(_DECIMAL)).alias("numbers"))
    total = by_file.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("files"), *[F.sum(c).alias(c) for c in ("filled", "wholes", "numbers")])
    return total.select("column_name", "files", "filled", F.when(F.col("filled") == 0, None)
                        .when(F.col("wholes") == F.col("filled"), "bigint")
                        .when(F.col("numbers") == F.col("filled"), "double").otherwise("string").alias("type"))


def typed_table(fields: DataFrame, types: DataFrame) -> DataFrame:
    """All lines as one table with the columns and types found, and their ``source_file``.

    A column without values is text.  Of names that differ only in case, later ones get a number.
    """
    columns, taken = [F.col("file_name").alias("source_file")], {"source_file"}
    for row in types.orderBy("column_name").collect():      # one row per column of the table
        stem = name = row["column_name"] or "unnamed"
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{stem}_{number}"
        taken.add(name.lower())
        place = F.array_position("names", row["column_name"]).cast("int")
        text = F.nullif(F.when(place > 0, F.try_element_at("values", place)), F.lit(""))
        columns.append(text.cast(row["type"] or "string").alias(name))
    return fields.where("values is not null").select(*columns)
