"""Graph algorithms on edge tables (``src``, ``dst`` and, for weighted algorithms, ``weight``).

Every step is a join and an aggregation, so a node's adjacency list is never collected in one place.
Iterative algorithms run to convergence and materialize intermediate results in the shared directory.
"""
