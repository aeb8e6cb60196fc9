"""Identity clusters equal a brute-force union-find over the same links."""

import os
import re

from funnelworks.operators.components import connected_components
from funnelworks.operators.identity import run_company_identity_clusters
from oracle import duck


def brute_force(root):
    con = duck(root)
    leads = con.execute("SELECT id, phone, email FROM leads").fetchall()
    orders = con.execute("SELECT id, phone, email, quotation_id FROM sales_orders").fetchall()
    quotes = dict(con.execute("SELECT id, lead_id FROM quotations WHERE lead_id IS NOT NULL").fetchall())
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    nodes = [((0, i), p, e) for i, p, e in leads] + [((1, i), p, e) for i, p, e, _ in orders]
    for n, _, _ in nodes:
        parent[n] = n
    first = {}
    for n, phone, email in nodes:
        for key in (("p", re.sub(r"[^0-9]", "", phone or "")), ("e", re.sub(r"\s", "", (email or "").lower()))):
            if key[1]:
                if key in first:
                    union(n, first[key])
                else:
                    first[key] = n
    lead_ids = {i for i, _, _ in leads}
    for i, _, _, q in orders:
        if q in quotes and quotes[q] in lead_ids:
            union((1, i), (0, quotes[q]))
    size = {}
    for n in parent:
        size[find(n)] = size.get(find(n), 0) + 1
    out = set()
    for n in parent:
        r = find(n)
        out.add((("lead", "order")[n[0]], n[1], f"{('lead', 'order')[r[0]]}:{r[1]}", size[r]))
    return out


def test_clusters_match_union_find(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {tuple(r) for r in run_company_identity_clusters(spark, root).collect()}
    assert got == brute_force(root)


def test_clusters_on_odd_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {tuple(r) for r in run_company_identity_clusters(spark, root).collect()}
    assert got == brute_force(root)


def test_links_rebuild_the_clusters(spark):
    from funnelworks.operators.identity import run_lead_identity_links
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    clusters = {(r.kind, r.id): r.cluster for r in run_company_identity_clusters(spark, root).collect()}
    for node in clusters:
        find(node)
    for r in run_lead_identity_links(spark, root).collect():
        assert r.link in ("phone", "email", "quotation")
        a, b = find((r.from_kind, r.from_id)), find((r.to_kind, r.to_id))
        if a != b:
            parent[a] = b
    groups = {}
    for node in clusters:
        groups.setdefault(find(node), set()).add(clusters[node])
    assert all(len(labels) == 1 for labels in groups.values())
    assert len(groups) == len(set(clusters.values()))


def test_long_chain_folds_up(spark):
    # A chain whose smallest ids sit at both ends and whose largest meet in the middle.
    order = list(range(0, 60, 2)) + list(range(59, 0, -2))
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert got == {n: 0 for n in order}


def test_components_of_odd_edges(spark):
    edges = spark.createDataFrame([(5, 5), (None, 3), (9, 7), (7, 9), (7, 8), (2, 1)], "src long, dst long")
    got = sorted((r.node, r.label) for r in connected_components(edges).collect())
    assert got == [(1, 1), (2, 1), (7, 7), (8, 7), (9, 7)]
    assert connected_components(edges.where("false")).count() == 0
