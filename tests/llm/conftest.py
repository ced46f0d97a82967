import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string, name string"


@pytest.fixture
def documents(spark):
    """Build documents from (id, text) or (id, text, lang, source).  The last
    columns have names that the operators use themselves."""
    def build(*rows):
        full = [(*r, *[None] * (4 - len(r)), len(r[1] or ""), "r", "k", "n") for r in rows]
        return spark.createDataFrame(full, DOCS)
    return build
