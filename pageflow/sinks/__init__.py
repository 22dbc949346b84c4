"""Staged, all-or-nothing writes."""
