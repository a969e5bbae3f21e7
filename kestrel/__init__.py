"""kestrel: keyed sensor-reading and word-count analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers (``sources``), writers (``sinks``),
whole jobs composed from them (``plans``) and their Structured Streaming forms
(``streaming``).  Everything runs as Spark SQL plans; Python code inside tasks
is limited to small helpers behind Arrow-batched pandas functions.
"""

__version__ = "0.1.0"
