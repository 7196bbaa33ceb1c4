"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
preserves its input rows and columns and appends its output columns, replacing any input column
with the same name.
"""
