"""Jobs that chain the operators: the warehouse refresh, the converter runs, and the named
queries that run them over a folder of input tables."""
