"""crashlens: release-health analytics for mobile apps on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions.  Jobs that keep state between runs write it as tables
under a run store, one directory per run, so a rerun of the same run day reads
the same inputs and replaces only its own output.
"""

__version__ = "0.1.0"
