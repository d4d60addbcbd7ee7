"""DataFrame transformations implemented with built-in Spark functions.

Operators are independent of storage paths. Most are lazy; a few materialize reused intermediate
results in the scratch directory.
"""
