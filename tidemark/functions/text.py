"""String clean-up expressions for spreadsheet-born categorical columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def strip_ws(col) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included.

    ``trim`` only removes spaces, so a Unicode-aware regular expression is used.
    """
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def title_case_runs(col) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest.

    'in progress' -> 'In Progress', 're-opened' -> 'Re-Opened'.  The text is
    split into alternating letter / non-letter runs, each run is
    capitalised, and the runs are joined back.  NULL stays NULL.
    """
    runs = F.regexp_extract_all(_c(col), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(runs, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))))
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def map_category(col, mapping: dict[str, str], default: str | None = "Unknown") -> Column:
    """Strip and lower-case ``col`` and look it up in ``mapping``.

    Unmapped values and NULL both become ``default``.
    """
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), F.lower(strip_ws(col)))
    return F.coalesce(looked, F.lit(default)) if default is not None else looked
