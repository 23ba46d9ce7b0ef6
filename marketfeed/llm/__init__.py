"""Text and embedding preprocessing for language model training data.

Each operator takes DataFrames and selects only the columns it needs, so extra input columns never
collide with its internal ones. `queries` applies the operators to the tables in a data directory.
"""
