"""Readers for stored tables and the raw files delivered to publishers."""
