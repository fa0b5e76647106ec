import re
from itertools import combinations

from holdnet.llm.license_scan import PHRASES, TEMPLATES, VOCABULARY, TemplateIndex, scan_licences, words_of


def test_phrases_equal_a_plain_search(documents, make_docs):
    texts = [r.text for r in documents.collect()]
    texts += ["MIT-License, see the GNU General public License; mit license", "cc by cc\x7fBY", "xmit license", "mit licenseé", None, ""]
    found = {r.doc_id: r for r in scan_licences(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(places)[0], max(places)[0]) if places else (None, None)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(","))) and 0 <= r.score <= 1
    assert sum(r.n_base > 0 for r in found.values()) > 2


def test_notices_are_found_by_their_words_in_place(make_docs):
    filler = "some words of other text stand here " * 30
    texts = [f"{filler}{notice.upper()}. {filler}" for notice, _ in TEMPLATES.values()]
    changed = TEMPLATES["mit-notice"][0].replace("merge", "join").replace("publish", "print")
    lacking = TEMPLATES["mit-notice"][0].replace("free of charge", "for a fee")
    found = {r.doc_id: r.labels.split(",") for r in scan_licences(make_docs([*texts, changed, lacking, filler])).collect()}
    for i, label in enumerate(TEMPLATES):
        assert label in found[i]
    assert found[len(texts)] == ["mit-notice"] and found[len(texts) + 1] == found[len(texts) + 2] == [""]


def test_several_notices_in_one_text():
    """Whichever notice has the rarest words, the others keep their labels."""
    for rarest in TEMPLATES:
        own = set(TEMPLATES[rarest][0].encode().split())
        index = TemplateIndex({w: 9.0 if w in own else 1.0 for w in VOCABULARY}, 0.5)
        for n in range(2, len(TEMPLATES) + 1):
            for labels in combinations(TEMPLATES, n):
                text = " and other words ".join(TEMPLATES[label][0] for label in labels)
                assert index.match(words_of(text.encode())) == dict.fromkeys(labels, 1.0)


def test_empty_table(make_docs):
    assert scan_licences(make_docs(["x"]).limit(0)).count() == 0
