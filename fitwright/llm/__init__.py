"""Text preparation for language-model training: archiving, scoring, deduplication, decontamination and batching.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Every row is a
document, even if its id is null or duplicated. Null text is treated as empty, and other columns are ignored regardless
of their names. Nothing else in the library depends on this package.
"""
