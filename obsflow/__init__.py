"""obsflow: Spark jobs for per-city weather observation series.

Readings flow from a weather service, through a readings topic, into an
append-only raw table; a rebuild keeps each reading's earliest copy, decodes
its condition code and adds a three-reading rolling mean; features and a
random-forest forecast are derived from the cleaned table.  Every step is a
DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
