from pyspark.sql import functions as F

from holdnet.llm.substring_dedup import remove_repeated_passages, repeated_passages

PASSAGE = "The quick brown fox jumps over it. Every lazy dog sleeps on in the sun. No."


def test_passage_is_found_inside_other_lines(make_docs):
    texts = [f"Alpha beta.\n{PASSAGE}\nEnd of it.", f"Other words stand before. {PASSAGE} Gamma", "A clean text without anything that repeats at all."]
    rows = repeated_passages(make_docs(texts)).collect()
    assert {(r.doc_id, r.first_doc_id, texts[1][r.start : r.end].strip()) for r in rows} == {
        (1, 0, "The quick brown fox jumps over it."),
        (1, 0, "Every lazy dog sleeps on in the sun."),
        (1, 0, "No."),
    }


def test_later_occurrences_go_and_the_first_stays(make_docs):
    line = "one two three four five"
    docs = make_docs([f"{line}\n{line.upper()}\nrest", f"é{line}\n  {line} ", line], ids=[3, 1, 2])
    texts = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert texts == {1: f"é{line}\n  {line} ", 2: "", 3: "\n\nrest"}


def test_copied_lines_go_with_their_short_sentences(make_docs):
    line = "Yes. It is so. The quick brown fox jumps over it. No. Why not? Every lazy dog sleeps on in the sun. Go on."
    docs = make_docs([line, line, f"Other words. {line} More words.", "No. " * 7])
    assert [r.text.strip() for r in remove_repeated_passages(docs).orderBy("doc_id").collect()] == [
        line, "", "Other words. More words.", ("No. " * 7).strip()
    ]
    assert {r.doc_id: r.n for r in repeated_passages(docs).groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()} == {
        1: len(line.split()), 2: len(line.split())
    }


def test_all_repeats_of_a_corpus(documents):
    """Every long line that stands in an earlier document is covered by reported spans."""
    spans = {}
    for r in repeated_passages(documents).collect():
        assert r.first_doc_id <= r.doc_id
        spans.setdefault(r.doc_id, []).append((r.start, r.end))
    seen, n = set(), 0
    for r in documents.orderBy("doc_id").collect():
        lines, at = [], 0
        for line in r.text.split("\n"):
            if len(line.split()) >= 50 and " ".join(line.lower().split()) in seen:
                n += 1
                assert any(at <= a and b <= at + len(line) for a, b in spans[r.doc_id])
            lines.append(" ".join(line.lower().split()))
            at += len(line) + 1
        seen.update(lines)
    assert n > 5


def test_odd_rows(make_docs):
    docs = make_docs([None, "", "\n\n", "a b c d e", "a b c d e", "a b c d e"], ids=[1, 2, 3, 4, 4, None])
    assert repeated_passages(docs).count() == 0
    kept = remove_repeated_passages(docs)
    assert kept.columns == docs.columns and kept.count() == 6
    assert repeated_passages(docs.limit(0)).count() == 0
