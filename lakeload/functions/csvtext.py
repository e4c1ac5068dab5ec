"""Headerless CSV text parsed with built-in string functions.

Rules: UTF-8 text, a leading byte-order mark dropped; a line ends at LF with a CR before it
dropped, and the last line needs no LF; empty lines are skipped but keep their number. Fields are
comma-separated; a double-quoted field may hold commas and a doubled quote is one quote. An
unquoted empty field is NULL, a quoted empty one is ''. Integers are an optional '-' and digits
within BIGINT; datetimes are ISO 8601 ('T' or one space, optional fraction, optional 'Z' or
+-HH:MM) converted to UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# a quoted field, or an unquoted one that does not start with a quote
FIELD = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
LINE_PATTERN = rf"^(?:{FIELD})(?:,(?:{FIELD}))*+\z"  # possessive: any number of fields without recursion
FIELD_PATTERN = rf",({FIELD})"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def text_lines(df: DataFrame, content: str = "content") -> DataFrame:
    """Explode ``content`` (bytes) into ``line_no`` (1-based) and ``line``, empty lines kept.

    What follows the last LF is a line only if it is not empty. Bytes are read as text without
    validation, so malformed UTF-8 never fails the job (it only yields replacement characters).
    """
    text = F.nullif(F.regexp_replace(F.col(content).cast("string"), "^\ufeff", ""), F.lit(""))
    lines = F.split(F.regexp_replace(text, r"\r?\n?\z", ""), r"\r?\n", -1)
    return (df.select("*", F.posexplode(lines).alias("_pos", "line"))
            .withColumn("line_no", (F.col("_pos") + 1).cast("long"))
            .select(*df.columns, "line_no", "line"))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .when(field == "", F.lit(None).cast("string"))
            .otherwise(field))


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def _texts(schema: T.StructType, line: Column, fields: Column, width: Column | int | None = None) -> tuple[Column, list[Column]]:
    """Whether ``line`` has ``width`` fields (None: those of the schema), and the unquoted text of each."""
    count_ok = line.rlike(LINE_PATTERN) & (F.size(fields) == (len(schema.fields) if width is None else width))
    return count_ok, [_unquote(F.get(fields, i)) for i in range(len(schema.fields))]


def _values(schema: T.StructType, texts: list[Column]) -> list[Column]:
    """The typed value of each text; NULL if it has none."""
    values = []
    for f, raw in zip(schema.fields, texts):
        if isinstance(f.dataType, T.LongType):
            values.append(F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("long")))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            values.append(F.when(raw.rlike(DATETIME_PATTERN), raw.try_cast("timestamp")).cast("timestamp_ntz"))
        else:
            values.append(raw)
    return values


def _reason(schema: T.StructType, count_ok: Column, texts: list[Column], values: list[Column]) -> Column:
    reason = F.when(~count_ok, F.lit("field_count"))
    for f, raw, parsed in zip(schema.fields, texts, values):
        if not isinstance(f.dataType, T.StringType):
            name = "bad_integer" if isinstance(f.dataType, T.LongType) else "bad_datetime"
            reason = reason.when(raw.isNotNull() & parsed.isNull(), F.lit(name))
    return reason


def line_reason(schema: T.StructType, line: Column) -> Column:
    """Why ``line`` breaks the rules of ``schema``: 'field_count', or 'bad_integer' /
    'bad_datetime' for the first failing field; NULL for a good line. ``line`` may be any
    column expression, including a lambda variable of a higher-order function."""
    count_ok, texts = _texts(schema, line, _fields(line))
    return _reason(schema, count_ok, texts, _values(schema, texts))


def parse_fields(schema: T.StructType, line: str = "line", cut: tuple[Column, list[Column]] | None = None) -> list[Column]:
    """Typed columns of ``schema`` parsed from ``line`` plus ``reason`` (NULL for a good line).

    ``cut`` is what ``_texts`` gives for the line, if it is at hand already."""
    count_ok, texts = cut or _texts(schema, F.col(line), _fields(F.col(line)))
    values = _values(schema, texts)
    return [F.when(count_ok, v).alias(f.name) for f, v in zip(schema.fields, values)] + [_reason(schema, count_ok, texts, values).alias("reason")]


def parse_lines(lines: DataFrame, schema: T.StructType, width: Column | None = None) -> DataFrame:
    """``lines`` with the columns of ``parse_fields`` added, for tables of many lines.

    ``width`` is the number of fields that a line must have, if some have only the schema's first ones.
    Fields, texts, values and the reason are projected one after another. Each column would repeat
    the steps before it otherwise, in a generated method that is too large for Java to compile.
    """
    names = schema.fieldNames()
    line, count_ok, texts = F.col("line"), F.col("_count_ok"), [F.col(f"_{name}") for name in names]
    cut = lines.withColumn("_fields", _fields(line))
    found, raws = _texts(schema, line, F.col("_fields"), width)
    cut = cut.withColumns({"_count_ok": found} | {f"_{name}": raw for name, raw in zip(names, raws)})
    *values, _ = parse_fields(schema, cut=(count_ok, texts))
    typed = cut.withColumns(dict(zip(names, values)))
    reason = _reason(schema, count_ok, texts, [F.col(name) for name in names])
    return typed.withColumn("reason", reason).drop("_fields", "_count_ok", *(f"_{name}" for name in names))
