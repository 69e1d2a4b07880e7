"""Readers that turn input files and tables into DataFrames."""
