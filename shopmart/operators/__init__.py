"""Generic operators that take DataFrames and column names, independent of the shop's schemas.

All operators assume skewed data, where a single key may hold a third of the rows. They aggregate
before shuffling, and only use window partitions bounded by the calendar or a chunk size.
Given a large ``row_count``, some repartition first on fine-grained keys such as product and day,
so that the number of tasks scales with the input.
"""
