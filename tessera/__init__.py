"""tessera: analytics jobs written as Spark DataFrame plans.

The package is organised by layer:

* ``sources``   - declared schemas for the raw feeds, file scans and sinks.
* ``functions`` - column expressions (date parsing, text cleaning, numbers, JSON).
* ``operators`` - reusable DataFrame -> DataFrame operators (relational,
  aggregates, statistics, graphs, similarity, machine learning, UDF surface).
* ``plans``     - the data jobs of each feed (shop orders, ratings, the
  character graph, passengers, flyers, weather, documents, events).
* ``streaming`` - Structured Streaming jobs over the post feed.

Every job takes a ``SparkSession`` and the folder holding the raw Parquet
tables, builds one logical plan and leaves execution to Spark.
"""

__version__ = "0.1.0"
