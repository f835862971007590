"""Spark-native analytics for a retail loyalty platform's change-data-capture feed.

The package turns newline-delimited JSON export files of shopping sessions and
loyalty profiles into a bronze event store, keeps the current state of each
entity, flattens carts, discounts and offers, and builds customer, product,
channel and discount marts with reports and data checks on top.

Layout:

* ``functions`` - column expressions: casts, JSON helpers, money and time rules.
* ``sources``   - dataset specs, line tables, landing-folder readers, the conform step.
* ``operators`` - reusable DataFrame operators: latest state per key, flattening,
  top-k, data checks.
* ``plans``     - the models, marts, reports, insights and audits built from them.
* ``sinks``     - the load ledger, bronze writer, incremental loader and state upserts.
* ``streaming`` - Structured Streaming forms of the load and of the current-state tables.
* ``jobs``      - ready-made jobs of ``(spark, data_dir)`` over the line tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
