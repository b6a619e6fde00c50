"""Customer and order analytics on Spark.

The library keeps a shop's two stored tables (customers and orders), loads
daily landing feeds into them under the shop's data rules, and reports exact
decimal revenue by customer, city, status and date range.  Everything is a
DataFrame transformation; only small scalars (ids, offsets, error samples)
ever reach the Spark driver.

Layout:

* ``schemas``    fixed table and feed schemas, status labels, limits
* ``functions``  column expressions (names, city labels, text parsing)
* ``sources``    schema-checked scans, the versioned table store, the
                 month-partitioned order folder, JDBC import and export
* ``operators``  reports, data-quality rules, id assignment, loads and
                 deletes, approximate and learned analytics
* ``plans``      runnable jobs: read a data folder, run operators, write
* ``streaming``  the same loads and reports as Structured Streaming queries
"""

__version__ = "0.1.0"
