"""Relational operators over sales rows: summaries, orderings, validation, versions, windows."""
