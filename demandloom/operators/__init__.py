"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, operators expect a panel with one row per series and month. The size
of a series is then bounded by the number of months, so per-series windows and arrays are safe at
any scale. Cross-series operations aggregate first or sort using ``operators.ordering``.
"""
