"""Column selection, casting and name cleaning for report inputs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters removed from column names after spaces become underscores.
REMOVED_NAME_CHARACTERS = ". : + / ( ) [ ] \\ ,".split(" ")


def select_variables(df: DataFrame, names: list[str] | None = None, pattern: str | None = None,
                     exclude: list[str] | None = None) -> DataFrame:
    """Columns by a named list, else by a regular expression on the name,
    minus ``exclude``; the frame's column order is kept for a pattern."""
    if names is not None:
        cols = list(names)
    elif pattern is not None:
        rx = re.compile(pattern)
        cols = [c for c in df.columns if rx.search(c)]
    else:
        cols = list(df.columns)
    dropped = set(exclude or [])
    return df.select(*[F.col(f"`{c}`") for c in cols if c not in dropped])


def cast_columns(df: DataFrame, to_string: list[str] = (), to_double: list[str] = (),
                 optional: list[str] = ()) -> DataFrame:
    """Cast listed columns to string or double; a column named in
    ``optional`` may be absent, any other absent column raises."""
    present = set(df.columns)
    missing = [c for c in [*to_string, *to_double] if c not in present and c not in optional]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    casts = {c: F.col(f"`{c}`").cast("string") for c in to_string if c in present}
    casts.update({c: F.col(f"`{c}`").cast("double") for c in to_double if c in present})
    return df.withColumns(casts) if casts else df


def clean_name(name: str) -> str:
    out = name.replace(" ", "_")
    for ch in REMOVED_NAME_CHARACTERS:
        out = out.replace(ch, "")
    return out


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns so they are plain identifiers (spaces to ``_``, then
    punctuation removed); raises when two names collide after cleaning."""
    new = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return df.toDF(*new)


def has_mortgage(amount) -> F.Column:
    """True when a mortgage amount is positive; a missing amount stays null."""
    return F.col(amount) > 0 if isinstance(amount, str) else amount > 0


def whole_amount(amount) -> F.Column:
    """An amount rounded to a whole number, halves to the even neighbour."""
    return F.bround(F.col(amount) if isinstance(amount, str) else amount, 0)
