"""Text corpus preparation for language model training: filter, deduplicate, scan, mix and tokenize.

Document operators read ``doc_id`` and ``text``. They return the input columns listed in ``keep``
followed by their result columns. Other input columns are ignored regardless of name, and a result
column replaces a kept column with the same name. Nothing else in the library imports this package.
"""
