"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`. Other columns are
ignored or passed through, and output columns overwrite input columns of the same name. Unless
documented otherwise, a word is a sequence of characters other than space and U+0009 to U+000D.
Invalid UTF-8 bytes never cause a failure: the tokenizers and the language classifier decode them as
U+FFFD, while fingerprinting and deduplication compare and preserve the raw bytes.

Nothing else in the library imports this package.
"""
