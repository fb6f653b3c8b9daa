"""Inputs and outputs: stored tables, uploaded CSV files and workbooks, published folders."""
