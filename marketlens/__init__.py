"""marketlens: distributed analytics for daily equity bars on Spark.

The package turns a small market pipeline (a batch sector rollup, a JSON
message feed, a tick store and a dashboard) into DataFrame functions that
Catalyst plans end to end:

* ``sources``   - declared-schema readers and writers (bar files, rollup CSV,
                  tick store, message feed).
* ``functions`` - column expressions (trade date, labels, payload codec).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (rollups,
                  gainers boards, merged price series, feed checks).
* ``plans``     - end-to-end jobs over a folder of tables, each returning a
                  ``DataFrame``; some also have command-line entry points.
* ``streaming`` - Structured Streaming jobs over the message feed.
"""

__version__ = "0.1.0"
