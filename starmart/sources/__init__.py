"""Readers for the raw inputs and the stored tables, and the table lifecycle."""
