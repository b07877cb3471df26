"""Relational operators over scan DataFrames; none of them knows where the data lives."""
