"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``, and with ``lang`` and ``source`` where an operator needs them.
``README.md`` in this folder lists the operators. Nothing else in the library depends on this package.
"""
