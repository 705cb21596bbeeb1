"""Small-area survey indicators on Spark.

Every indicator is a DataFrame transformation keyed by geography, so one job
covers every tract, county, state and the nation at once.  Sub-packages:

* ``sources``   - declared-schema scans of the landed tables, CSV and workbook
                  readers, and the writers used to publish results.
* ``functions`` - Column-level helpers (null rules, margins of error,
                  rounding, label parsing, scoring).
* ``operators`` - DataFrame-level building blocks (current cells, labelling,
                  reshaping, geography stacking, merging fetches).
* ``plans``     - the indicator jobs; each takes ``(spark, root)`` where
                  ``root`` is the folder that holds the input tables.
* ``streaming`` - continuous landing of fetched estimates.
"""

__version__ = "0.1.0"
