"""Operators: plain functions from Spark DataFrames to a DataFrame."""
