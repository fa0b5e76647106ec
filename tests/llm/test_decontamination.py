import random
from itertools import combinations

from holdnet.llm.decontamination import MASKS, BenchmarkIndex, benchmark_overlaps, without_benchmark_text, words_of

ITEM = "a train leaves at noon and drives north for three hours before it turns back to where it came from".split()


def test_masks_survive_any_three_replaced_words():
    for replaced in combinations(range(15), 3):
        assert any(
            all(mask[i] == "0" or at + i not in replaced for i in range(len(mask)))
            for mask in MASKS
            for at in range(15 - len(mask) + 1)
        )


def test_every_place_of_replaced_words_in_short_items():
    for size, most in ((15, 3), (13, 2), (12, 2)):
        index = BenchmarkIndex.of([("item", " ".join(ITEM[:size]))])
        for n in range(1, most + 1):
            for replaced in combinations(range(size), n):
                words = ["other" if i in replaced else w for i, w in enumerate(ITEM[:size])]
                found = index.overlaps(" ".join(["before"] * 9 + words + ["after"] * 9), 12)
                assert [item for item, *_ in found] == ["item"]


def test_passages_with_replaced_words_are_found(spark, make_docs):
    rng = random.Random(2)
    filler = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    changed = [w if i % 7 else "other" for i, w in enumerate(ITEM, 1)]
    texts = [filler(20) + ITEM + filler(5), [w.upper() + "," for w in changed], ITEM[:8] + filler(30), filler(50), filler(3) + ITEM[3:17]]
    docs = make_docs([" ".join(t) for t in texts])
    benchmark = spark.createDataFrame([(1, " ".join(ITEM)), (2, None), (3, ""), (4, "too short")], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 1, 20, 20, 20), (1, 1, 0, 20, 18), (4, 1, 3, 14, 14)}
    clean = without_benchmark_text(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 3}


def test_whole_items_in_a_corpus(spark, sf0001, documents, monkeypatch):
    """Against looking for every item as a whole, with the benchmark in one part and in many."""
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    texts = {r.doc_id: " ".join(words_of(r.text)) for r in documents.collect()}
    items = {r.item_id: " ".join(words_of(r.text)) for r in benchmark.collect()}
    wanted = {(d, i) for d, text in texts.items() for i, item in items.items() if item in text}
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents, benchmark).collect()} == wanted != set()
    monkeypatch.setattr("holdnet.llm.decontamination.WORDS_A_PASS", 300)
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents, benchmark).collect()} == wanted


def test_odd_rows(spark, make_docs):
    docs = make_docs([None, "", " ".join(ITEM), " ".join(ITEM)], ids=[1, 2, None, None])
    benchmark = spark.createDataFrame([("q", " ".join(ITEM))], "item_id string, text string")
    assert [r.item_id for r in benchmark_overlaps(docs, benchmark).collect()] == ["q", "q"]
    assert without_benchmark_text(docs, benchmark).count() == 4
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == benchmark_overlaps(docs.limit(0), benchmark).count() == 0
