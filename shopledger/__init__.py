"""Retail point-of-sale analytics on Spark.

The package turns the raw, all-text tables that a shop's capture sheets export
(open and archived sales, sale lines, products, expenses, stock snapshots and
stock counts) into typed tables, sales marts, inventory alerts and quality
reports, and runs the nightly refresh and the month-end close as restartable
Spark jobs.

Sub-packages:

* ``functions`` - column expressions: trimming, number and date reading, keys.
* ``sources``   - readers for raw exports and for the file warehouse.
* ``operators`` - cleaning, pairing of sales and lines, snapshots, quality checks.
* ``plans``     - the marts and reports built from cleaned tables.
* ``sinks``     - safe publishing and text export of marts.
* ``jobs``      - daily refresh, incremental refresh and month close.
* ``streaming`` - Structured Streaming versions of the live counters.
"""

DEFAULT_AS_OF = "2024-07-01 22:05:00"
DEFAULT_CLOSE_AS_OF = "2024-07-01 08:00:00"
