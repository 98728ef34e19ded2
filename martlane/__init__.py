"""martlane: a Spark-native real-time shop warehouse.

The library turns two raw feeds of an online shop into a layered warehouse:

* the app's behaviour log (one JSON message per line) is cleaned, its
  new-visitor flags are corrected, and it is split into start, page, display,
  action and error records;
* the database change feed is normalised, routed by a rule table into fact
  topics and dimension tables, and merged into current dimensions;
* orders, order lines and payments are joined within time bounds into wide
  tables and enriched from the dimensions;
* four windowed statistics are computed: visitors, products, provinces and
  search keywords.

Every step is a DataFrame operator (``martlane.operators``) that runs on
tables and, where the step is stateful over time, on Structured Streaming
sources (``martlane.streaming``).  ``martlane.plans`` wires the operators
into the jobs a data team runs.
"""

__version__ = "0.1.0"
