"""Table operators: DataFrame transformations and the statistics they need.

An operator is a no-op if its column is absent. Operators that need statistics compute them eagerly
for all of their columns at once, or accept precomputed statistics so that jobs can share them.
"""
