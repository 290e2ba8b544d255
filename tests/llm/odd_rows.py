"""A made-up table of documents with null, empty, very long and repeated rows, and columns that clash with results."""

PROSE = " ".join(f"word{k % 97}x{k % 89}" for k in range(300))
ROWS = [
    (1, PROSE, "a"), (2, PROSE, "a"), (3, PROSE.replace("word5x5 ", "other "), None), (4, None, "b"), (5, "", "b"),
    (6, " \n\t ", None), (None, "a text without an id but with more than ten words in its only line", "a"), (None, None, None),
    (7, "x" * 200_000, "c"), (8, "long " * 40_000, "c"), (9, "a b c", "a"), (9, "a b c", "a"), (10, "\U0001f600 é\r\nü\n\n", "é"),
]
CLASHING = ("size", "key", "set", "n", "shard", "failed", "copies", "word", "line", "source_size", "first", "label")


def odd_documents(spark, rows=ROWS):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.selectExpr("*", *(f"'mine' as `{name}`" for name in CLASHING))
