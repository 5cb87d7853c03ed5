"""Readers that turn files and raw payloads into DataFrames."""
