"""Every query with reference SQL returns the same rows as the SQL, on small and odd tables."""

from __future__ import annotations

import pytest

from touchline.plans import jobs
from touchline.plans.reference import REFERENCE_SQL, normalized_rows, reference_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    columns, expected = reference_rows(REFERENCE_SQL[name], tables)
    df = getattr(jobs, name)(spark, tables)
    assert df.columns == columns
    assert normalized_rows(df.collect()) == expected
