"""Reusable DataFrame operators that work on any CDC feed."""
