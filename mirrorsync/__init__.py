"""mirrorsync: keep large mirrors of rendered wiki articles up to date with Spark.

The package turns page listings, redirect graphs, change feeds and landed API
responses into the next state of a stored article corpus, and reports on each
run.  Every job is a plain DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scans and pick join strategies at run time.

Sub-packages:

* ``sources``   - readers for landed files and tables (renders, site info, dumps,
  title lists, site addresses).
* ``functions`` - reusable column expressions (white space, aliases, links).
* ``operators`` - table operators (redirects, changes, pages, corpus, links,
  conflicts, sessions).
* ``plans``     - end-to-end jobs (sync, reconcile) that compose the operators and
  write their outputs.
* ``streaming`` - Structured Streaming versions of the change-feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
