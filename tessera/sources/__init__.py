"""Readers and generators that turn stored data into DataFrames."""
