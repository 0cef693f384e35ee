import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (id, text) pairs, with extra columns whose names operators use."""
    def make(rows, extra="score double, n_words long"):
        return spark.createDataFrame([(i, t, None, "s", len(t or ""), None, None) for i, t in rows],
                                     f"{DOCUMENT}, {extra}")
    return make
