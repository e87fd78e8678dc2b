"""Every job with reference SQL returns exactly the reference's rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tidyorders.plans import jobs
from tidyorders.plans.oracles import ORACLE_SQL

ORDERED = {"revenue_by_category", "revenue_by_category_from_export", "order_details", "top_customers_by_revenue"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, name, folder):
    from tests.conftest import data_root

    path = str(data_root() / folder)
    result = getattr(jobs, name)(spark, path)
    expected = duck(path).execute(ORACLE_SQL[name])
    cols = [d[0] for d in expected.description]
    assert result.columns == cols
    assert_same_rows(result.collect(), expected.fetchall(), ordered=name in ORDERED)
