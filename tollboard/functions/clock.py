"""Clock text to hour and minutes.

Time is recorded as text such as ``7:05`` or ``07:05:59``. It is split at ``:``, not parsed as a
time of day, so ``25:61`` gives hour 25 and minutes 61: the values are never range-checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as text: optional sign and ASCII digits, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str, data_type: str = "int") -> Column:
    """Strict integer parse: null unless the text is a sign and digits that fit ``data_type``."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast(data_type))


def _parts(time: Column | str) -> Column:
    return F.split(_col(time), ":")


def extract_hour(time: Column | str) -> Column:
    """The text before the first ``:`` (all of it when there is none) as an integer, else null."""
    return parse_int(F.get(_parts(time), 0))


def extract_minutes(time: Column | str) -> Column:
    """The text between the first and second ``:`` as an integer; null without a ``:``."""
    return parse_int(F.get(_parts(time), 1))
