import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_words int, row string, part int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts; the last three columns have names that operators might use themselves."""

    def make(texts, langs=None, sources=None, ids=None):
        ids = ids or range(len(texts))
        langs, sources = langs or ["en"] * len(texts), sources or ["s"] * len(texts)
        return spark.createDataFrame([(i, t, g, s, 7, "x", None) for i, t, g, s in zip(ids, texts, langs, sources)], DOCS)

    return make


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")
