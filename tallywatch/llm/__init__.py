"""Operators that turn crawled pages, documents and chat logs into training data.

This package depends on the rest of tallywatch, but not vice versa.
"""
