"""Readers and writers: tables, spreadsheet exports, confirmation files, databases."""
