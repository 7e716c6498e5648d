"""Column functions agree with a plain Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from zipflow.functions import normalize_zip, parse_event_time

BRACED = re.compile(r"\{(\d+)\}")
RUN = re.compile(r"\d{8}-\d{6}")


def normalize(text):
    if text is None:
        return None
    m = BRACED.search(text)
    u = m.group(1) if m else text
    return u.rjust(5, "0") if len(u) < 5 else u


def event_time(text):
    m = RUN.search(text or "")
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(0), "%Y%m%d-%H%M%S")
    except ValueError:
        return None


zip_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789{}ax -", max_size=9),
    st.from_regex(r"\{?[0-9]{1,6}\}?", fullmatch=True))
time_texts = st.one_of(
    st.text(alphabet="0123456789-Zx. ", max_size=20),
    st.from_regex(r"x?20[0-9]{2}[01][0-9][0-3][0-9]-[0-2][0-9][0-5][0-9][0-5][0-9](Z|\.250)?", fullmatch=True))


@settings(max_examples=5, deadline=None)
@given(st.lists(zip_texts, min_size=1, max_size=60))
def test_normalize_zip_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "z string")
    got = [r[0] for r in df.select(normalize_zip("z")).collect()]
    assert got == [normalize(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(time_texts, min_size=1, max_size=60))
def test_event_time_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [event_time(t) for t in texts]
