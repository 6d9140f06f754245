"""tagloom: customer-profile tagging, resolver-log analytics and model jobs on Spark.

The package is organised by role:

* ``functions``  - column expressions shared by every job (repeatable hashing,
  strict text parsing, UTC calendar arithmetic).
* ``sources``    - readers and writers: files, catalog tables, JDBC, keyed wide
  tables (the upsert-by-key store the profile lives in) and JSON exports.
* ``operators``  - DataFrame-to-DataFrame building blocks: rule-table parsing,
  code lookups, range bands, rankings, backfills, log summaries, tags, RFM.
* ``ml``         - feature preparation, regression, classification, clustering
  and recommendation with Spark MLlib.
* ``streaming``  - the resolver-log stream parser and its sinks.
* ``plans``      - whole jobs: the rule-driven job runner, imports, the member
  profile build and ready-made reports over a folder of Parquet tables.
"""

__version__ = "0.1.0"
