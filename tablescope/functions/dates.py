"""Reading dates held as text.

A text column is read with a single format: the one, from a fixed candidate
list, under which the most of its values are valid calendar dates (earlier
formats win ties). Each candidate is an anchored regular expression, so a value
matches only when the whole cell (untrimmed) has that shape; the captured parts
are then assembled with `try_make_timestamp_ntz`, which rejects impossible
dates such as 30 February. Bare years, month names and times never match.
Everything is a JVM-side expression, so the parse stays inside whole-stage
code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.kinds import col as colref

ISO_FORMAT = "yyyy-MM-dd"
NATIVE_FORMAT = "native"

# English month names and their three-letter forms, as accepted in dates and questions.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Weekday names, Monday first (Monday = 0).
WEEKDAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

_ISO_RX = r"^(\d{4})-(\d{2})-(\d{2})( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


@dataclass(frozen=True)
class DateFormat:
    name: str
    regex: str
    year: int
    month: int
    day: int
    month_by_name: str | None = None  # "abbr" or "full" when the month is a word


# Candidate formats for text dates, earlier winning ties.
DATE_FORMATS: list[DateFormat] = [
    DateFormat(ISO_FORMAT, _ISO_RX, 1, 2, 3),
    DateFormat("yyyy/M/d", r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 1, 2, 3),
    DateFormat("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 1, 2),
    DateFormat("d/M/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1),
    DateFormat("M-d-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 3, 1, 2),
    DateFormat("d-M-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 3, 2, 1),
    DateFormat("d-MMM-yyyy", r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$", 3, 2, 1, "abbr"),
    DateFormat("d MMM yyyy", r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$", 3, 2, 1, "abbr"),
    DateFormat("MMM d, yyyy", r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$", 3, 1, 2, "abbr"),
    DateFormat("MMMM d, yyyy", r"^([A-Za-z]+) (\d{1,2}), (\d{4})$", 3, 1, 2, "full"),
]
FORMATS_BY_NAME = {f.name: f for f in DATE_FORMATS}


def _month_map(names: list[str]) -> Column:
    pairs = []
    for i, n in enumerate(names, start=1):
        pairs += [F.lit(n), F.lit(i)]
    return F.create_map(*pairs)


def parse_with(c: Column | str, fmt: str) -> Column:
    """Timestamp (NTZ) of a text column read in one format; NULL where it does not fit."""
    c = colref(c) if isinstance(c, str) else c
    if fmt == NATIVE_FORMAT:
        return c.cast("timestamp_ntz")
    f = FORMATS_BY_NAME[fmt]
    if f.name == ISO_FORMAT:
        return F.when(c.rlike(f.regex), c.cast("string").try_cast("timestamp_ntz"))

    def part(i: int) -> Column:
        return F.regexp_extract(c, f.regex, i)

    if f.month_by_name:
        names = MONTH_ABBREVIATIONS if f.month_by_name == "abbr" else MONTH_NAMES
        month = F.try_element_at(_month_map(names), F.lower(part(f.month)))
    else:
        month = part(f.month).cast("int")
    built = F.try_make_timestamp_ntz(
        part(f.year).cast("int"), month, part(f.day).cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(c.rlike(f.regex), built)


# Any value that some candidate format could read has this shape: a leading
# four-digit year, or a four-digit year at the end after a non-digit.
_DATE_SHAPE = r"^[0-9]{4}[-/][0-9]|^[0-9A-Za-z][^\n]{2,24}[^0-9][0-9]{4}$"


def date_candidate(c: Column) -> Column:
    """The value where it could be a date in some candidate format, else NULL.

    One cheap test spares the per-format checks for names, codes and free text.
    """
    return F.when((F.length(c) >= 6) & (F.length(c) <= 32) & c.rlike(_DATE_SHAPE), c)


def choose_format(counts: list[int]) -> tuple[str | None, int]:
    """Best format from per-format counts (earlier wins ties); None when nothing parses."""
    best, best_n = None, 0
    for f, n in zip(DATE_FORMATS, counts):
        if n is not None and n > best_n:
            best, best_n = f.name, n
    return best, best_n
