"""Small invented documents with odd rows, shared by the tests of this folder."""

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, size string"

# Invented for the tests: nulls, empty and blank texts, repeated rows and texts, mixed white space.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old stone bridge at dawn.", "en", "a"),
    (2, "The quick  brown\nfox jumps over the lazy dog near the old stone bridge at dawn.", "en", "b"),
    (3, "", "en", "a"),
    (4, None, None, None),
    (5, " \t\n ", "de", "a"),
    (6, "ein Wort ▁ über\x0balles\x0chinweg\r\n", "de", None),
    (7, "a b c a b c a b c\nsame line\nsame line\n\n\nsame line\nsame line", "en", "b"),
    (8, "x" * 3000 + " " + "y " * 3000, "en", "c"),
    (9, "\U0001f600 emoji and 中文字 text İstanbul", None, "c"),
    (10, "The quick brown fox jumps over the lazy dog near the old stone bridge at dawn.", "en", "b"),
    (10, "The quick brown fox jumps over the lazy dog near the old stone bridge at dawn.", "en", "b"),
    (None, "no id here", "en", "b"),
]


def odd_documents(spark):
    """The rows above, with two more columns named as operators name theirs inside."""
    rows = [(i, t, lang, source, None if t is None else len(t), "clash", "clash") for i, t, lang, source in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return odd_documents(spark).filter(F.lit(False))


def documents(spark, folder):
    """The given documents as Spark rows and as (doc_id, text) pairs."""
    table = spark.read.parquet(f"{folder}/documents.parquet")
    return table, [(row.doc_id, row.text) for row in table.select("doc_id", "text").collect()]
