import random
import re
from itertools import combinations

import xxhash

from holdnet.llm.scratch import connected_components
from holdnet.llm.simhash import keep_one_per_group, near_duplicate_groups, near_links


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    """Smallest node that each node reaches."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_groups_equal_comparing_all_pairs(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    wanted = components(prints, links)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert found == {i: (prints[i], wanted[i]) for i in texts}
    assert len(set(wanted.values())) < len(wanted)


def test_links_connect_dense_and_chained_fingerprints(spark, monkeypatch):
    monkeypatch.setattr("holdnet.llm.simhash.TILE", 8)  # many tiles for a few rows
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    centre = rng.getrandbits(64)
    prints |= {centre ^ (1 << a) ^ (1 << b) for a, b in combinations(range(0, 64, 5), 2)}
    chain = rng.getrandbits(64)
    for i in range(0, 60, 3):
        chain ^= 7 << i
        prints.add(chain)
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)], "node bigint, fingerprint bigint")
    wanted = components(range(len(prints)), [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3])
    links = near_links(nodes)
    pairs = [(r.a, r.b) for r in links.collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in pairs)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {n: found.get(n, n) for n in wanted} == wanted


def test_odd_rows(make_docs):
    docs = make_docs([None, "", " \n ", "One two", "ONE  two", "x " * 60_000, "x " * 60_000], ids=[5, 6, 7, 8, 9, 10, None])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found[5] == found[6] == found[7] == (0, 5)
    assert found[8][1] == found[9][1] == 8 and found[10][1] == found[None][1] == 10
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {5, 8, 10, None}
    assert near_duplicate_groups(docs.limit(0)).count() == keep_one_per_group(docs.limit(0)).count() == 0
