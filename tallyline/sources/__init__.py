"""Inputs: Parquet tables and folders of text files."""
