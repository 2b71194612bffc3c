"""Identity clusters against a union-find over the same links."""

import random

from vatio.operators.identity import customer_identity_clusters

DDL = "cliente_id bigint, email string, telefono string"


def union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, email, phone in rows:
        find(cid)
        for key in ((("e", email.strip().lower()) if email is not None else None),
                    (("t", phone) if phone is not None else None)):
            if key is None:
                continue
            if key in by_key:
                a, b = find(cid), find(by_key[key])
                parent[max(a, b)] = min(a, b)
            else:
                by_key[key] = cid
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in comps.values() for x in m}


def test_chain_through_email_and_phone(spark):
    rows = [(5, "a@x.co", "1"), (3, " A@X.CO\n", "2"), (9, "b@x.co", "2"), (7, "c@x.co", "3"), (8, "d@x.co", "4")]
    got = {r.cliente_id: (r.cluster_id, r.cluster_size)
           for r in customer_identity_clusters(spark.createDataFrame(rows, DDL)).collect()}
    assert got == {5: (3, 3), 3: (3, 3), 9: (3, 3), 7: (7, 1), 8: (8, 1)}


def test_random_graph_matches_union_find(spark):
    rnd = random.Random(17)
    rows = [(rnd.randrange(300), f"u{rnd.randrange(120)}@m.co", str(rnd.randrange(150)))
            for _ in range(260)]
    rows += [(1000 + i, f"solo{i}@m.co", f"s{i}") for i in range(5)]
    got = {r.cliente_id: (r.cluster_id, r.cluster_size)
           for r in customer_identity_clusters(spark.createDataFrame(rows, DDL)).collect()}
    assert got == union_find(rows)


def test_long_chain_converges(spark):
    # ids 0..255 linked in a chain: i and i+1 share a phone; ids are shuffled so the
    # smallest id sits in the middle of the chain
    order = list(range(256))
    random.Random(5).shuffle(order)
    rows = [(cid, f"{cid}@m.co", str(min(i, i + 1))) for i, cid in enumerate(order)]
    rows += [(cid, f"{cid}@m.co", str(i + 1)) for i, cid in enumerate(order[:-1])]
    got = {r.cliente_id: (r.cluster_id, r.cluster_size)
           for r in customer_identity_clusters(spark.createDataFrame(rows, DDL)).collect()}
    assert set(got.values()) == {(0, 256)}
