"""Readers for raw report feeds."""
