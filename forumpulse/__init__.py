"""forumpulse: what online communities say about named things, as Spark jobs.

Subpackages: ``sources`` (tables, payloads, sinks), ``functions`` (column
functions), ``operators`` (DataFrame-to-DataFrame steps), ``plans``
(composed jobs over a data folder) and ``streaming`` (continuous jobs).
"""
