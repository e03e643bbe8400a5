"""Versioned keyed tables.

A cell is identified by (``row_key``, ``col_family``, ``qualifier``). A table has one row per cell version, with
its ``ts`` and ``cell_value``. Writes, deletes and lookups are applied in batches.
"""
