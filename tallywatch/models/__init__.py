"""Lightweight MLlib models for assessing a count before it is announced."""
