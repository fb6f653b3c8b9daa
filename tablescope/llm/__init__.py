"""Operators that prepare text corpora for language-model training, and ready jobs over a `documents` table."""
