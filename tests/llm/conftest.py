import pytest


@pytest.fixture()
def documents(spark):
    """Builds a table of documents from (doc_id, text) pairs.  Its further
    columns have names that the operators use themselves."""
    def build(rows):
        filled = [(i, t, None, "a" if k % 3 else None, None, True, 1, "x") for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(
            filled, "doc_id long, text string, lang string, source string, n_chars long, "
                    "kept boolean, size int, text_sha256 string").repartition(3)
    return build


#: Made-up rows with every odd case: nulls, empty and blank texts, repeated
#: rows, equal ids, ties and a very long text.
ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "one two three four five six"), (5, "one two  three four five\nsix"),
       (5, "one two  three four five\nsix"), (None, "one two three four five six"), (None, None), (6, "short"),
       (7, "Short"), (8, "é ü ß 漢字 İ emoji 😀 text"), (9, "word " * 60_000), (4, "another text under the same id")]


@pytest.fixture()
def odd(documents):
    return documents(ODD)
