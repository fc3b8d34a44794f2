"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

import math
import os

from riskflow import config as cfg
from riskflow.plans import queries
from riskflow.sources.tables import Tables


def test_approx_quantiles_within_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = queries.approx_amount_quantiles(spark, folder).collect()
    rows = Tables(spark, folder).labelled().select(cfg.COUNTRY, cfg.AMOUNT).collect()
    groups = {("global", None): [r[1] for r in rows if r[1] is not None]}
    for r in rows:
        if r[0] is not None and r[1] is not None:
            groups.setdefault(("country", r[0]), []).append(r[1])
    assert {(g.level, g.group_value) for g in got} == set(groups)
    for g in got:
        values = sorted(groups[(g.level, g.group_value)])
        n = len(values)
        target = math.ceil(g.q * n)
        positions = [j + 1 for j, v in enumerate(values) if v == g.amount]
        assert positions, f"{g} is not one of the group's values"
        assert min(abs(j - target) for j in positions) <= 0.01 * n


def _components_brute_force(cards, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c in cards:
        find(("c", c))
    for c, d in edges:
        a, b = find(("c", c)), find(("d", d))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for group in members.values():
        cs = [v for k, v in group if k == "c"]
        ds = [v for k, v in group if k == "d"]
        for c in cs:
            out[c] = (min(cs), len(cs), len(ds))
    return out


def test_shared_entity_components_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    t = Tables(spark, folder)
    txns = t.labelled().select(cfg.KEY, "card1").unionByName(t.unlabelled().select(cfg.KEY, "card1")).collect()
    card_of = {}
    for k, c in txns:
        if c is not None:
            card_of.setdefault(k, []).append(c)
    edges = set()
    for k, info in t.sessions().select(cfg.KEY, "DeviceInfo").collect():
        if info is None:
            continue
        d = info.strip().lower()
        if d:
            for c in card_of.get(k, []):
                edges.add((c, d))
    want = _components_brute_force({c for cs in card_of.values() for c in cs}, edges)
    got = {r.card1: (r.component_id, r.component_cards, r.component_devices)
           for r in queries.shared_entity_components(spark, folder).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    from riskflow.operators.graph import shared_entity_components

    # A chain card0 - dev0 - card1 - dev1 - ... joins all cards into one group; card 99 stays alone.
    n = 40
    txns = [(i, float(1000 - i)) for i in range(n)] + [(500, 99.0)]
    sessions = [(i, f" Dev{i} ") for i in range(n)] + [(i + 1, f"dev{i}") for i in range(n - 1)]
    t = spark.createDataFrame(txns, "TransactionID long, card1 double")
    s = spark.createDataFrame(sessions, "TransactionID long, DeviceInfo string")
    out = {r.card1: r for r in shared_entity_components(t, s).collect()}
    assert len(out) == n + 1
    assert {r.component_id for c, r in out.items() if c != 99.0} == {float(1000 - n + 1)}
    assert out[1000.0].component_cards == n and out[1000.0].component_devices == n
    assert (out[99.0].component_id, out[99.0].component_cards, out[99.0].component_devices) == (99.0, 1, 0)
