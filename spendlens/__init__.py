"""spendlens: customer, payment and retail analytics as Spark DataFrame operators.

The package is organised by responsibility:

- ``sources``    declared schemas and loaders for the wallet star and the retail tables.
- ``functions``  column expressions (text, dates, percent text) with the dialect's semantics.
- ``operators``  reusable relational building blocks: case-insensitive star joins,
                 null-aware anti joins, distributed global ranking and salted joins for hot keys.
- ``plans``      the analyses themselves, DataFrame in and DataFrame out.
- ``jobs``       ready-made reports of ``(spark, base_path)`` that wire tables to plans.
- ``streaming``  the incremental fact loader built on Structured Streaming.
- ``session``    session defaults and the shared checkpoint folder.
"""

__version__ = "0.1.0"
