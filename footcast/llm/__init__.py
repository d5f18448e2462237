"""Jobs that turn a text corpus into training data for language models.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Both columns are nullable
and may contain duplicates. Reporting operators ignore all other columns. Filtering and transformation operators pass
other columns through, overwriting any that share a name with an output column. Text is never truncated, regardless
of length, and empty input produces empty output.
"""
