"""Property tests: list parsing and title case agree with Python's own string rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entitywatch.functions.labels import title_case
from entitywatch.functions.lists import parse_list_text

items = st.lists(st.text(alphabet="abcXYZ:' ,é[]", max_size=6), max_size=4)
words = st.text(alphabet="abcXYZéß_ .09", max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(items, min_size=1, max_size=8))
def test_parse_list_text_matches_python(spark, lists):
    texts = ["[" + ", ".join(f"'{i}'" for i in one) + "]" for one in lists]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_list_text(F.col("t")).alias("p")).collect()]
    assert got == [t.strip("[]").replace("'", "").split(", ") for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(words, min_size=1, max_size=8))
def test_title_case_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(title_case(F.col("t")).alias("p")).collect()]
    assert got == [t.title() for t in texts]
