"""campuslake: Spark-native analytics for an online school's CRM, marketing and learning data.

Layers:

* ``sources``   reading warehouse tables, landed files (JSON, CSV, XML, sheets) and databases; sinks.
* ``functions`` column expressions (text clean-up, time zones, date tokens, JSON scalars).
* ``operators`` DataFrame operators (rule labelling, skew-safe ranking, reshaping, incremental marks).
* ``plans``     load jobs, checks and reports composed from the operators.
* ``streaming`` the incremental loads as restartable Structured Streaming queries.

Every transform takes and returns DataFrames and is built from Spark's own expressions,
so Catalyst can push filters to the scan, prune columns and plan the shuffles.
"""

__version__ = "0.1.0"
