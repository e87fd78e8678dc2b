"""One customer holding a third of all lines: results stay exact, hot groups are cut early."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tidyorders.operators import dedup, history
from tidyorders.operators.staging import clean_staging
from tidyorders.plans import pipeline
from tidyorders.sources.tables import EXPORT_ROWS_SCHEMA
from tidyorders.sources.workspace import Workspace

N = 3000


def made_up_export(spark):
    """Invented lines: every third line belongs to one wholesale account, with copies and odd rows."""
    rows = []
    for i in range(1, N + 1):
        hot = i % 3 == 0
        email = "buyer@wholesale.test" if hot else f"user{i % 400}@shop.test"
        phone = "2025550100" if hot else (f"20255{i % 700:05d}" if i % 5 else "")
        order = str(10_000 + (i if i % 50 else i - 1))  # every 50th line re-sends the previous order id
        rows.append((i, 1 + i % 7, order, "Harbor Supply" if hot else f"Name {i % 400}", email, phone,
                     "Reno" if i % 11 else "reno ", "nv", f"Item {i % 37}", "tools", f"{1 + i % 90}.50",
                     str(1 + i % 4), f"{1 + i % 12}/{1 + i % 28}/2023", "Shipped"))
    # Odd rows: all-null fields, a repeated row, a blank identity.
    rows.append((N + 1, 1, None, None, None, None, None, None, None, None, None, None, None, None))
    rows.append((N + 2, 1, *rows[2][2:]))
    rows.append((N + 3, 2, "99999", "  ", "N/A", "", "Reno", "NV", "Item 1", "tools", "x", "", "", "?"))
    return spark.createDataFrame(rows, EXPORT_ROWS_SCHEMA)


@pytest.fixture(scope="module")
def built(spark):
    ws = Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return pipeline.tables_from_export(made_up_export(spark), ws)


def test_hot_group_is_limited_before_the_shuffle(spark):
    staged = clean_staging(made_up_export(spark))
    plan = dedup.dedup_keep_first(staged)._jdf.queryExecution().executedPlan().toString()
    first_limit, first_exchange = plan.rfind("WindowGroupLimit"), plan.rfind("Exchange hashpartitioning")
    # Plans print the root first, so a limit printed after the exchange runs before it (map side).
    assert first_limit > first_exchange >= 0


def test_hot_customer_is_one_row(built):
    _, t = built
    hot = t.customers.where(F.col("email") == "buyer@wholesale.test").collect()
    assert len(hot) == 1
    n_orders = t.orders.where(F.col("customer_id") == hot[0].customer_id).count()
    assert n_orders > N // 4


def test_dense_ids_under_skew(built):
    _, t = built
    for name, col in (("customers", "customer_id"), ("order_items", "order_item_id")):
        df = getattr(t, name)
        r = df.agg(F.min(col), F.max(col), F.count(F.lit(1)), F.count_distinct(col)).first()
        assert (r[0], r[1], r[3]) == (1, r[2], r[2])


def test_hot_history_matches_scan(built):
    stages, _ = built
    ident = stages.with_identity
    got = history.contact_history(ident).where(F.col("identity_key") == "buyer@wholesale.test").collect()
    rows = sorted(
        ident.where("identity_key = 'buyer@wholesale.test' AND order_id IS NOT NULL")
        .select("order_id", "clean_phone", "clean_city", "clean_state").collect(),
        key=lambda r: r.order_id,
    )
    runs = []
    for r in rows:
        vals = (r.clean_phone, r.clean_city, r.clean_state)
        if runs and runs[-1][0] == vals:
            runs[-1][1] += 1
        else:
            runs.append([vals, 1])
    assert sorted((g.version, g.orders) for g in got) == [(i + 1, n) for i, (_v, n) in enumerate(runs)]
