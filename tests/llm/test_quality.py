import re
from collections import Counter

import pytest

from holdnet.llm.quality import judge, keep_good_documents


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_verdicts_on_a_corpus(spark, sf0001, documents):
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    found = {r.doc_id: r for r in judge(documents).collect()}
    for r in documents.collect():
        f = found[r.doc_id]
        counts = plain_counts(r.text)
        assert (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words) == counts
        assert f.base_failed == (counts[0] < 50 or counts[4] > 0.5 * counts[0])
        assert not (f.base_failed and f.kept)
    good = [f.kept for i, f in found.items() if quality.get(i) == 1 and not f.base_failed]
    bad = [f.kept for i, f in found.items() if quality.get(i) == 0]
    assert all(good) and sum(bad) <= 0.2 * len(bad)


@pytest.mark.parametrize("text", ["a b c a b c a", "x x x x", "a b a b", "ü \x85 \x0bz\n\n ü", "one", "a\r\na\r\nb \n a"])
def test_counts_of_small_texts(make_docs, text):
    r = judge(make_docs([text])).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)


def test_short_texts_without_common_words_are_left_out(make_docs):
    prose = [" ".join(f"the word{i} of" for i in range(n)) for n in (20, 60)]
    debris = [" ".join(f"cell{i} row unit" for i in range(100, 100 + n)) for n in (17, 30, 49)]
    found = judge(make_docs(prose + debris, ["en"] * 2 + [None] * 3)).collect()
    assert {r.doc_id for r in found if r.kept} == {0, 1} and not any(r.base_failed for r in found)


def test_odd_rows(make_docs):
    prose = " ".join(f"the word{i} of" for i in range(60))
    docs = make_docs([None, "", prose, prose, "a b c " * 30_000], [None, None, None, "en", "de"], ids=[1, 2, 3, None, 5])
    found = {r.doc_id: r for r in judge(docs).collect()}
    assert found[1].n_words == found[2].n_words == 0 and found[1].base_failed and not found[1].kept
    assert found[5].n_repeat_words == 90_000 and not found[5].kept
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, None}
    assert judge(docs.limit(0)).count() == keep_good_documents(docs.limit(0)).count() == 0
    assert judge(docs.where("lang is null")).where("kept").count() == 1
