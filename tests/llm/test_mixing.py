from collections import defaultdict

import pytest

from holdnet.llm.mixing import lay_out, mix_documents, mix_pieces, mixed_amounts, schedule


def plain_targets(sizes, weights=(5, 2, 1)):
    """Fill the sources by weight, again and again, until none is above three times its size."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if rate * weight[s] > 3 * sizes[s]}
        if not full:
            return target | {s: rate * weight[s] for s in free}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3.0 * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("block_words", [7, 2048])
def test_amounts_meet_the_targets(documents, block_words):
    rows = mixed_amounts(documents, block_words=block_words).collect()
    source = {r.doc_id: r.source for r in documents.collect()}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r["size"]
    assert len(rows) == len(source) and target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed_amounts(documents, block_words=block_words).collect()))


def test_every_stretch_of_the_mix_is_near_the_weights(make_docs):
    docs = make_docs(["w " * 100] * 90, sources=["a"] * 30 + ["b"] * 30 + ["c"] * 30)
    laid, targets = lay_out(docs)
    slots = schedule(targets, 10)
    pieces = mix_pieces(laid, slots, 10).orderBy("slot", "at").collect()
    share = {r.source_no: r.target / 9000 for r in targets.collect()}
    assert sum(p.n_words != 10 for p in pieces) <= 3  # the last block of each source ends at its target
    so_far = defaultdict(int)
    for n, piece in enumerate(pieces, 1):
        so_far[piece.source_no] += 1
        assert all(abs(so_far[s] - n * share[s]) < 4 for s in share)


def test_odd_rows(make_docs):
    docs = make_docs([None, "", "a b", "a b", "c " * 50_000, "d e f"], sources=["x", "x", None, None, "y", ""], ids=[1, 2, 3, 3, None, 6])
    rows = mixed_amounts(docs).collect()
    assert len(rows) == 6 and all(r.taken <= 3 * r["size"] for r in rows)
    assert {r.doc_id: r["size"] for r in rows} == {1: 0, 2: 0, 3: 2, None: 50_000, 6: 3}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {3, None, 6}
    for few in (docs.limit(0), docs.where("doc_id < 3")):
        assert mixed_amounts(few).count() == few.count() and mix_documents(few).count() == 0


def test_documents_are_repeated_to_the_weights(documents):
    total = lambda docs: sum(len(r.text.split()) for r in docs.select("text").collect())
    assert total(mix_documents(documents)) == pytest.approx(total(documents), rel=0.1)
