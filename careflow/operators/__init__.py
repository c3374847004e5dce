"""Generic DataFrame operators.

Each takes a DataFrame and column names (or ``Column`` expressions) and returns
a DataFrame; none collects rows to the driver.
"""
