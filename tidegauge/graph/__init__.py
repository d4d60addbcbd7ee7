"""Algorithms on the user messaging graph.

They run eagerly and materialize intermediate results in the scratch directory.
"""
