"""Exploratory data profiles for any table, returned as DataFrames for plotting standard charts."""
