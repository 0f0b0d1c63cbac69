"""Relational operators over DataFrames: checks, filters, joins, aggregates and windows."""
