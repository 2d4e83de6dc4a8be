import pytest

# Made-up rows with what real tables may hold: nulls, blanks, repeated rows and ids, a very
# long text, and columns whose names the operators use themselves.
PROSE = "The river runs past the old mill, and children watch the boats go by every summer evening. "
ROWS = [
    (1, PROSE * 4, "en", "a"), (2, PROSE * 4, "en", "a"), (2, PROSE * 4, "en", "a"), (3, None, "en", None),
    (4, "", None, "b"), (5, " \n\t ", "de", "b"), (6, "one", "en", "c"), (7, PROSE * 3000, "en", None),
    (8, "Home | About | Contact | Shop | News\n" + PROSE * 5, "en", "c"),
    (9, "WIN!! NOW!! BUY!! THIS!! " * 30, "xx", "c"), (10, "été à la plage \U0001f600 mañana", "fr", "d"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(*r, len(r[1] or ""), "x", 0, 0.5) for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "id string, n_words int, kept double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
