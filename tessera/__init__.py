"""tessera: an incremental car-sales warehouse and a registry-driven CSV to JSON Lines
converter, written as plain Spark DataFrame jobs.

Layers: landed sales files -> typed staging (with a quarantine for lines whose numbers do
not parse) -> bronze batches past a stored high-water mark -> silver (derived columns) ->
type-1 dimensions with dense surrogate keys and a sales fact (the star schema).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
