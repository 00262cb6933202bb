"""Operators that prepare document collections for language-model training.

Each module holds one operator: it takes DataFrames and column names, and returns
a DataFrame. ``jobs`` applies them to a folder of tables. Nothing outside this
package imports it.
"""
