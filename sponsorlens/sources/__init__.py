"""Readers and writers for input folders, published tables, CSV files and scratch tables."""
