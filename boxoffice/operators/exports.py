"""Tables exported as text, converted to their declared types."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice import schema as S
from boxoffice.functions.convert import clean_text, to_date, to_integer, to_time


def _converted(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return to_date(value)
    if isinstance(dtype, T.TimestampNTZType):
        return to_time(value)
    return to_integer(value, dtype.simpleString())


def typed_rows(texts: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` given as text, converted to its declared types.

    Returns the columns of ``table``, ``original`` (the row's text as it came) and
    ``failed`` (the columns that did not convert, NULL there).  Text columns pass
    unchanged; elsewhere white space around a value is dropped and empty text is NULL.
    """
    columns, failures, cleaned = [], {}, []
    for field in S.SCHEMAS[table].fields:
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            columns.append(value)
            cleaned.append(value)
            continue
        cleaned.append(clean_text(value).alias(field.name))
        typed = _converted(value, field.dataType)
        columns.append(typed.alias(field.name))
        failures[field.name] = value.isNotNull() & typed.isNull()
    original = F.struct(*S.SCHEMAS[table].fieldNames()).alias("original")
    # Names are listed only for rows that failed; for the others, nearly all, a plain test is enough.
    names = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in failures.items()]))
    failed = F.when(reduce(or_, failures.values()), names).otherwise(F.array().cast("array<string>"))
    # Cleaned in a step of its own: the conversions read each value several times.
    return texts.select(*cleaned, original).select(*columns, "original", failed.alias("failed"))
