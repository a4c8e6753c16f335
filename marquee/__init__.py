"""marquee: a film and television catalogue engine on Apache Spark.

The package loads tab-separated title, rating, credit and person deliveries into
typed Parquet tables, ranks genres, titles and actors, builds one profile page per
actor and keeps those pages in a versioned page table. Every job is a DataFrame
plan: Catalyst picks the physical strategy and nothing passes through the driver.

Layout:

* ``marquee.tables``      table schemas and the loader for a folder of tables
* ``marquee.functions``   column expressions and shared ranking helpers
* ``marquee.operators``   reusable filters, joins and the co-star graph
* ``marquee.plans``       the queries: rankings, profiles, analytics, quality
* ``marquee.sources``     delivered text lines, ingest and the page table store
* ``marquee.streaming``   Structured Streaming versions of the feed jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
