import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table with the usual columns from (id, text) pairs or fuller rows."""
    def build(rows):
        full = [(*r, *("en", "web")[len(r) - 2:], len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, "
                                           "n_chars long")
    return build
