"""A small table of documents with the odd rows every operator must survive. All texts are made up."""

import pytest

LONG = "lorem  ipsum\tdolor sit amet, consectetur\nadipiscing " * 900
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank", "en", "a"),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank", "en", "b"),
    (3, "the QUICK brown fox jumps over the lazy dog near the old river bank", None, "a"),
    (4, None, "en", None),
    (5, "", "en", "a"),
    (6, " \t\n ", "de", "b"),
    (7, "naïve café ✓ 漢字漢字 \x00 \x1f \x85   end's we'll 12345", "fr", "b"),
    (8, LONG, "en", "a"),
    (9, LONG + "x", "en", "c"),
    (9, LONG + "x", "en", "c"),
    (None, "no id here, but some words to count", "en", "c"),
    (11, "word", "es", "c"),
    (12, "漢字" * 3000, "zh", "c"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string, key int, size string, row int"


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with nulls, repeats, empty and long texts, and columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, i, "s", i) for i, r in enumerate(ROWS)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
