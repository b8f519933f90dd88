"""Every query that has reference SQL returns the same rows as DuckDB does."""

import pytest

from tests.compare import assert_same_rows
from wordtally.plans import queries
from wordtally.plans.reference_sql import available, reference_sql


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, name, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.001" else odd_dir
    df = getattr(queries, name)(spark, base)
    assert_same_rows(df, base, reference_sql(name))
