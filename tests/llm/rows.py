"""Small documents made up for the tests, with the odd cases every operator must take."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD = [  # nulls, empty and blank texts, repeated rows and ids, long words, other alphabets
    (None, "text without an id", "en", "a", 1), (900, None, None, None, None), (901, "", "en", "a", 0),
    (902, " \t\n\r\x0b\x0c ", "en", "b", 7), (903, "x" * 5000, None, "b", 5000),
    (904, "Größe ÄÖ   é́ 日本 語\x1c!", "de", "c", 3), (905, "same row", "en", "a", 8),
    (905, "same row", "en", "a", 8), (906, "same row\n\n", "en", None, 9), (906, "other text of that id", "en", "a", 9),
    (907, "ends <|endoftext|> here <|ENDOFTEXT|>, <|startoftext|>not", "en", "b", 50)]


def frame(spark, rows, parts: int = 3):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def documents(spark, folder: str):
    return spark.read.parquet(f"{folder}/documents.parquet")
