"""Delivered files to warehouse to scores: the archive path equals the table path."""

import os
import zipfile

import pytest

from builders import raw_rows
from peerscope.operators import benchmarks as bm
from peerscope.operators import rules, star
from peerscope.operators.standardize import standardize
from peerscope.sources.extracts import resolve_headers
from pyspark.errors import PySparkException


def scores(lines):
    providers = star.dim_providers(lines)
    return rules.markup_flags(lines, providers, bm.benchmarks_by_provider(lines, providers))


def test_strict_standardize_fails_on_malformed_numbers(spark):
    resolved = resolve_headers(raw_rows(spark, [dict(), dict(alw="$5.00")]), "t")
    assert standardize(resolved, ("FL",)).count() == 2
    with pytest.raises(PySparkException):
        standardize(resolved, ("FL",), strict=True).collect()
