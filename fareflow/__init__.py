"""fareflow: flight itinerary analytics and ticket ranking on Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``sources``    readers and writers with declared schemas (parquet, CSV, JSON, JDBC, tables);
* ``functions``  column expressions (leg lists, flags, category text, hash draws);
* ``operators``  relational building blocks (fact projection, traffic, fares, legs,
                 dimensions, location resolution, travellers, features, model, ranking);
* ``plans``      runnable jobs over a folder of input tables, each ``job(spark, data_dir)``;
* ``streaming``  Structured Streaming versions of the load, fare, traffic and ranking jobs.
"""

__version__ = "0.1.0"
