"""Checks on files that have landed but are not loaded yet."""
