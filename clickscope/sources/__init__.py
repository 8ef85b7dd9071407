"""Readers and writers: raw text lines, stored click tables, cell and document forms."""
