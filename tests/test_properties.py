"""Properties: results do not depend on partitioning; text rules agree with plain Python."""

import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docketflow.functions import text
from docketflow.operators import metrics, party
from docketflow.operators.feeds import harmonize_county_feeds, public_cases
from docketflow.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_collapse_independent_of_partitioning(spark, odd_dir):
    rows = read_table(spark, odd_dir, "party_rows")
    shuffled = rows.repartition(13, F.rand(seed=3))
    assert _rows(party.collapse_cases(rows)) == _rows(party.collapse_cases(shuffled))
    assert _rows(party.dedupe_party_rows(rows)) == _rows(party.dedupe_party_rows(shuffled))


def test_monthly_metrics_independent_of_partitioning(spark, odd_dir):
    pub = public_cases(harmonize_county_feeds(read_table(spark, odd_dir, "county_filings")))
    a = metrics.monthly_area_metrics(pub, "precinct_id")
    b = metrics.monthly_area_metrics(pub.repartition(7, F.rand(seed=5)), "precinct_id")
    assert _rows(a) == _rows(b)


def py_title(s, seps=" -/"):
    s = s.lower()
    return "".join(c.upper() if i == 0 or s[i - 1] in seps else c for i, c in enumerate(s))


def py_extract_zip(a):
    import unicodedata
    s = "".join(c for c in a if not unicodedata.category(c).startswith("P"))
    s = "".join(" " if c.isalpha() else c for c in s)
    s = " ".join(s.split())
    return s.split(" ")[-1][:5] if s else ""


ALPHABET = string.ascii_letters + string.digits + " -/.,'#" + "éü"


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=1, max_size=20))
def test_title_case_and_zip_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = df.select(text.title_case("a").alias("t"), text.extract_zip("a").alias("z")).collect()
    assert [r.t for r in got] == [py_title(v) for v in values]
    assert [r.z for r in got] == [py_extract_zip(v) for v in values]
