"""The regex-free number test agrees with the documented pattern on generated strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from peerscope.functions.cleaning import DECIMAL_PATTERN, INTEGER_PATTERN, is_malformed
from pyspark.sql import functions as F

ALPHABET = "0123456789.-+eE ,$aNI\t"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=300, max_size=300))
def test_shape_test_matches_the_pattern(spark, values):
    values = values + ["-", ".", "-.", "5.", ".5", "-.5", "1.2.3", "12.0", "1,204", " 7 ",
                       "NaN", "Infinity", "1e5", "+5", "--5", "5-", "0x10", "5d"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", is_malformed(F.col("v"), "int").alias("i"),
                    is_malformed(F.col("v"), "double").alias("d")).collect()
    for row in got:
        text = row.v.strip(" ").replace(",", "")
        blank = text == ""
        assert row.i == (not blank and not re.fullmatch(INTEGER_PATTERN, text)), row.v
        assert row.d == (not blank and not re.fullmatch(DECIMAL_PATTERN, text)), row.v
