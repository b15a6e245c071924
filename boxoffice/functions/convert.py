"""Text-to-type conversion of uploaded and exported values.

Box-office terminals upload ticket lines as text, and tables are exported as text.  A value is trimmed of
white space, and empty text means NULL.  Ids, price and seat convert when
they are an optionally signed run of ASCII digits that fits the type; a
purchase date when it is ``d-MON-yyyy`` (one or two day digits, English
month abbreviation in any case) or ``yyyy-mm-dd`` and a real calendar date; a
time when it is ``y-m-d h:mi:s`` and a real date and time.
All conversions are built-in expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DAY_MONTH_YEAR = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
DATE_AND_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ ]+([0-9]{1,2}:[0-9]{2}:[0-9]{2})$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
WHITE_SPACE = " \t\n\x0b\f\r"


def clean_text(c: Column) -> Column:
    """Trimmed of leading and trailing white space; empty text becomes NULL."""
    trimmed = F.trim(c, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", trimmed)


def to_integer(text: Column, type_name: str) -> Column:
    """An optionally signed digit run converted to ``int`` or ``bigint``; NULL when it does not fit."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def to_date(text: Column) -> Column:
    """``d-MON-yyyy`` or ``yyyy-mm-dd`` converted to a date; NULL when not a real date."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(F.substring(F.substring_index(text, "-", 2), -3, 3)))
    year = F.substring(F.substring_index(text, "-", -1), 1, 4)
    iso_from_dmy = F.concat_ws("-", year, month.cast("string"), F.substring_index(text, "-", 1))
    iso = (
        F.when(text.rlike(DAY_MONTH_YEAR), iso_from_dmy)  # month 0, for no known name, is no date
        .when(text.rlike(ISO_DATE), text)
    )
    return iso.try_cast("date")


def to_time(text: Column) -> Column:
    """``y-m-d h:mi:s``, month and day of one or two digits, as a time without zone; NULL when not a real one."""
    iso = F.concat(F.substring_index(text, " ", 1), F.lit(" "), F.regexp_extract(text, DATE_AND_TIME, 4))
    return F.when(text.rlike(DATE_AND_TIME), iso.try_cast("timestamp_ntz"))
