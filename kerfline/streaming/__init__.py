"""Incremental and streaming loads of the cutting archive and confirmation files."""
