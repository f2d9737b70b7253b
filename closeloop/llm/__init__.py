"""Text-corpus operators: preparation of documents for language-model training."""
