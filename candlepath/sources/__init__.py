"""Readers of the provider tables, the trade feed and landed files."""
