"""Readers and writers for input tables, folders of files, stored tables and reports."""
