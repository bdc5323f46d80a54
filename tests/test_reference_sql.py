"""Each job against reference SQL run by DuckDB over the same tables."""

import pytest

from compare import assert_same
from motionml.plans import correlation, features, files


def test_correlation_matrix_matches_sql(spark, sf001):
    assert_same(correlation.corr_matrix(spark, sf001), sf001, correlation.CORR_MATRIX_SQL, digits=7)
