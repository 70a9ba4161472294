"""Text corpus preprocessing for language-model training: filtering, deduplication, redaction and tokenisation.

Nothing else in the library imports this subpackage.
"""
