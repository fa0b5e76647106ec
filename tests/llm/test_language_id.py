import zlib

import numpy as np

from holdnet.llm.language_id import best_path, identify_languages, predict_with_held_out, train


def test_accuracy_on_held_out_documents(documents):
    found = {r.doc_id: r for r in predict_with_held_out(documents).collect()}
    langs = {r.doc_id: r.lang for r in documents.collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    right = [found[i].lang_pred == lang for i, lang in langs.items() if found[i].held_out]
    assert len(found) == len(langs) and np.mean(right) > 0.95


def test_path_equals_the_full_table():
    """Against trying every labelling of short texts."""
    rng = np.random.default_rng(1)
    for _ in range(100):
        scores = rng.normal(0, 3, (5, 3))
        paths = np.array(np.meshgrid(*[range(3)] * 5)).reshape(5, -1).T
        value = lambda p: scores[range(5), p].sum() - 2.0 * np.count_nonzero(np.diff(p))
        assert np.isclose(value(best_path(scores, 2.0)), max(map(value, paths)))


def test_spans_scripts_and_odd_rows(make_docs):
    english, greek = "the house and the garden with many old trees ", "το σπίτι και ο κήπος με πολλά δέντρα "
    german = "das haus und der garten mit vielen alten bäumen "
    model = train(make_docs([english * 9, german * 9, greek * 9, None, "unlabelled"], ["en", "de", "el", "en", None]))
    assert model.languages == ["de", "el", "en"]
    docs = make_docs([english * 3 + german * 3, greek, None, "", "12 34 !?", "a " * 50_000], ids=[1, 2, 3, 4, None, 6])
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [(s.first_word, s.n_words, s.lang) for s in found[1].spans] == [(0, 27, "en"), (27, 27, "de")]
    assert found[2].lang_pred == "el" and found[2].score == 1
    assert [(found[i].lang_pred, found[i].score) for i in (3, 4, None)] == [("und", 0)] * 3
    untaught = train(make_docs(["x"], [None]))
    assert {r.lang_pred for r in identify_languages(docs, untaught).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0
