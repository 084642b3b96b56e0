"""Text preprocessing operators for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. All operators treat null text as an empty
string, decode invalid UTF-8 as U+FFFD, and return an empty result for empty input. An operator that
adds columns overwrites existing columns of the same name and leaves all others unchanged.

Nothing else in the library imports this package.
"""
