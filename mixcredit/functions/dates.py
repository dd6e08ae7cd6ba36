"""Week texts to dates, with JVM-side expressions only.

Exports write weeks in many layouts: ``1/6/2020``, ``01/06/2020``,
``1-6-2020``, ``1/6/20``, ``1/6/2020 0:00``, padded with spaces. Lookups use
year-month-day: ``2020-01-06``, ``2020/1/6`` or ``20200106``. Both parsers
trim the text, ignore a trailing time of day, accept ``/``, ``-`` and ``.`` as
separators and read two-digit years 00-68 as 20xx and 69-99 as 19xx. Anything
else, including impossible dates such as 2/30/2020, gives null instead of an
error, so one bad cell never fails a job.

Each text is rewritten once into ``year-month-day`` by a regex replacement and
then parsed by ``try_to_date``, which rejects impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional time of day after the date: "0:00", "13:45:10", "0:00:00.000", "1:00 PM".
_TIME = r"(?:[ T]+\d{1,2}:\d{2}(?::\d{2}(?:\.\d*)?)?(?:\s*[AaPp][Mm])?)?"
_SEP = r"[/.\-]"
# Month/day/year with a two- or four-digit year.
_MDY = rf"^(\d{{1,2}}){_SEP}(\d{{1,2}}){_SEP}(\d{{4}}|\d{{2}}){_TIME}$"
# Year-month-day, separated or compact (20200106).
_YMD = rf"^(\d{{4}}|\d{{2}}){_SEP}(\d{{1,2}}){_SEP}(\d{{1,2}}){_TIME}$|^(\d{{4}})(\d{{2}})(\d{{2}}){_TIME}$"
# Two-digit years: 00-68 are 20xx, 69-99 are 19xx.
_YEAR_20 = r"^(6[0-8]|[0-5]\d)-"
_YEAR_19 = r"^(69|[7-9]\d)-"


def _text(col: Column | str) -> Column:
    return F.trim(F.col(col) if isinstance(col, str) else col)


def _from_canonical(ymd: Column) -> Column:
    """'yyyy-m-d' or 'yy-m-d' text to DATE, null if not a calendar date."""
    full = F.regexp_replace(F.regexp_replace(ymd, _YEAR_20, "20$1-"), _YEAR_19, "19$1-")
    return F.try_to_date(full, "y-M-d")


def parse_mdy(col: Column | str) -> Column:
    """Month/day/year text to DATE; null when empty or not a calendar date."""
    text = _text(col)
    return F.when(text.rlike(_MDY), _from_canonical(F.regexp_replace(text, _MDY, "$3-$1-$2")))


def parse_ymd(col: Column | str) -> Column:
    """Year-month-day text to DATE; null when empty or not a calendar date."""
    text = _text(col)
    canonical = F.regexp_replace(text, _YMD, "$1$4-$2$5-$3$6")
    return F.when(text.rlike(_YMD), _from_canonical(canonical))
