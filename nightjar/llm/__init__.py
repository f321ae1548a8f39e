"""Operators for preparing language-model training text: filtering, joining, mixing, encoding."""
