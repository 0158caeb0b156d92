"""Operators that turn web crawl data into training data for language models.

This subpackage is optional: it depends on the library's shared helpers, and nothing else imports it.
Each operator's docstring lists its input columns. Operators that return their input rows pass other
columns through and overwrite any column with the same name as an output column.
"""
