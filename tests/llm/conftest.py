import pytest


@pytest.fixture
def docs_of(spark):
    """Builds a documents table from (doc_id, text) pairs. All texts in these tests are made up."""
    def build(rows, extra=""):
        return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build
