"""eventmart: a Spark library that turns a shop's click-tracking feed into a star schema and reports.

Layers, each a plain DataFrame function built from Spark's own operators:

* ``sources``   - land delivered CSV files (or the delivery-log tables) as the bronze table.
* ``operators`` - silver cleaning rules, the star schema, business reports, customer
  analytics, journeys, approximate reports and data-quality checks.
* ``plans``     - multi-step jobs that read and write whole layers (rebuilds, incremental
  loads, publishing, the nightly refresh) and one job per report over a tables folder.
* ``streaming`` - Structured Streaming versions of landing, cleaning and live aggregates.
"""

__version__ = "0.1.0"
