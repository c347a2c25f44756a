"""Operators for preparing language-model training data: each is a ``DataFrame -> DataFrame`` job."""
