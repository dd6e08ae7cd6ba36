"""Week parsers against a plain-Python reading of the same layouts."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from mixcredit.functions.dates import parse_mdy, parse_ymd

SEPARATORS = st.sampled_from(["/", "-", "."])
TIMES = st.sampled_from(["", " 0:00", " 13:45:10", "T01:02:03", " 0:00:00.000", " 1:00 PM", "  9:30am"])
PADDING = st.sampled_from(["", " ", "  "])


def _year(text: str) -> int:
    y = int(text)
    if len(text) == 2:
        return 2000 + y if y <= 68 else 1900 + y
    return y


def _date(y: int, m: int, d: int):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _number(value: int, pad: bool) -> str:
    return f"{value:02d}" if pad else str(value)


@st.composite
def mdy_texts(draw):
    m, d = draw(st.integers(0, 13)), draw(st.integers(0, 32))
    two_digit = draw(st.booleans())
    y = draw(st.integers(0, 99)) if two_digit else draw(st.integers(1900, 2099))
    year = f"{y:02d}" if two_digit else str(y)
    text = (draw(PADDING) + _number(m, draw(st.booleans())) + draw(SEPARATORS) + _number(d, draw(st.booleans()))
            + draw(SEPARATORS) + year + draw(TIMES) + draw(PADDING))
    return text, _date(_year(year), m, d)


@st.composite
def ymd_texts(draw):
    m, d = draw(st.integers(0, 13)), draw(st.integers(0, 32))
    y = draw(st.integers(1900, 2099))
    if draw(st.booleans()):
        text = f"{y}{m:02d}{d:02d}"
        year = str(y)
    else:
        two_digit = draw(st.booleans())
        year = f"{y % 100:02d}" if two_digit else str(y)
        text = (year + draw(SEPARATORS) + _number(m, draw(st.booleans())) + draw(SEPARATORS)
                + _number(d, draw(st.booleans())))
    text = draw(PADDING) + text + draw(TIMES) + draw(PADDING)
    return text, _date(_year(year), m, d)


# Texts no layout accepts.
NOT_DATES = ["", "   ", "week 1", "2020", "1/6", "1/6/2020/1", "13/45/2020x", "2020-01-06 25", "1 / 6 / 2020"]


def _parsed(spark, parser, texts):
    df = spark.createDataFrame([(t,) for t in texts], "week string")
    return [r[0] for r in df.select(parser("week")).collect()]


@settings(max_examples=4, deadline=None)
@given(st.lists(mdy_texts(), min_size=50, max_size=200))
def test_month_day_year(spark, cases):
    texts = [t for t, _ in cases] + NOT_DATES
    expected = [e for _, e in cases] + [None] * len(NOT_DATES)
    assert _parsed(spark, parse_mdy, texts) == expected


@settings(max_examples=4, deadline=None)
@given(st.lists(ymd_texts(), min_size=50, max_size=200))
def test_year_month_day(spark, cases):
    texts = [t for t, _ in cases] + NOT_DATES
    expected = [e for _, e in cases] + [None] * len(NOT_DATES)
    assert _parsed(spark, parse_ymd, texts) == expected
