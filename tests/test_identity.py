"""Identity clusters and contact history match brute-force versions."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest

from tidyorders.operators import history, identity
from tidyorders.plans import pipeline
from tidyorders.sources.tables import read_export_rows
from tidyorders.sources.workspace import Workspace


@pytest.fixture(scope="module")
def ident(spark, odd_dir):
    ws = Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return pipeline.run_stages(read_export_rows(spark, odd_dir), ws, write_all=False).with_identity


def test_clusters_match_union_find(ident):
    rows = ident.select("row_seq", "clean_email", "clean_phone", "identity_key").collect()
    parent = {r.row_seq: r.row_seq for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_seen = {}
    for r in rows:
        keys = []
        if r.clean_email is not None:
            keys.append(("e", r.clean_email))
        if r.clean_phone is not None:
            keys.append(("p", r.clean_phone))
        if r.clean_email is None and r.clean_phone is None and r.identity_key is not None:
            keys.append(("n", r.identity_key))
        for k in keys:
            if k in first_seen:
                a, b = find(first_seen[k]), find(r.row_seq)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_seen[k] = r.row_seq
    members = defaultdict(list)
    for r in rows:
        members[find(r.row_seq)].append(r.row_seq)
    want = {}
    for group in members.values():
        for s in group:
            want[s] = (min(group), len(group))
    got = {r.row_seq: (r.cluster_id, r.cluster_size) for r in identity.transitive_clusters(ident).collect()}
    assert got == want


def test_contact_history_matches_scan(ident):
    rows = ident.where("identity_key IS NOT NULL AND order_id IS NOT NULL").select(
        "identity_key", "order_id", "clean_phone", "clean_city", "clean_state").collect()
    per_key = defaultdict(list)
    for r in rows:
        per_key[r.identity_key].append(r)
    want = set()
    for key, rs in per_key.items():
        rs.sort(key=lambda r: r.order_id)
        runs = []
        for r in rs:
            vals = (r.clean_phone, r.clean_city, r.clean_state)
            if runs and runs[-1][0] == vals:
                runs[-1][2] = r.order_id
                runs[-1][3] += 1
            else:
                runs.append([vals, r.order_id, r.order_id, 1])
        for i, (vals, first, last, n) in enumerate(runs, start=1):
            want.add((key, i, *vals, first, last, n, i == len(runs)))
    got = {tuple(r) for r in history.contact_history(ident).collect()}
    assert got == want
