"""Air-quality sensor telemetry on Spark.

The package turns landed sensor payloads, device listings and legacy CSV exports
into quality-assured tables: typed Level 0 readings, hourly means over
sufficiently complete hours, Level 1 readings with faulty values masked and mass
spikes capped, and site-calibrated Level 2 concentrations.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so it composes with ``df.transform`` and runs the
same on two sensors or a large fleet.

Layout:

``functions``  column expressions (parsing, rounding, names, status bits)
``sources``    readers and writers for tables, payloads, listings and exports
``operators``  relational building blocks (levels, hourly, registry, geo, ...)
``plans``      named end-to-end products that read a folder of tables
``streaming``  run-by-run variants on Structured Streaming
"""

__version__ = "0.1.0"
