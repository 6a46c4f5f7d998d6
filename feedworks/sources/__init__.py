"""Readers that turn delivered tables, files and archives into DataFrames."""
