"""Column expressions: kinds and name rules, date parsing, word extraction."""

from tablescope.functions.dates import DATE_FORMATS, parse_with
from tablescope.functions.kinds import col, is_id_like, kind_of, nan_as_null

__all__ = ["DATE_FORMATS", "parse_with", "col", "is_id_like", "kind_of", "nan_as_null"]
