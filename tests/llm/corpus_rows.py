"""Rows for tests of the training-data operators, with awkward cases included."""

# Invented texts: NULL, empty, blanks only, very long, repeated, non-Latin, and look-alikes of control strings.
ODD_TEXTS = [
    None, "", "   ", "one", "A  b\t c\n\nd ", "naïve café déjà vu " * 3, "日本語のテキスト 🙂🙂 ok", "x" * 5000,
    "word " * 3000, "the same text twice", "the same text twice", "tab\there \x1c odd\x85space ", "It's 12 o'clock, we're",
]


def odd_documents(spark, texts=None):
    """Documents with the odd texts, an extra column and NULLs in every column but the id."""
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "web", None, i)
            for i, t in enumerate(ODD_TEXTS if texts is None else texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long")
