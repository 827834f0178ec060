"""Readers and writers: the raw tables, report files and text outputs."""
