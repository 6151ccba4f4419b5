"""Sales-incentive analytics on Spark.

Order messages from a call-center topic are decoded, totalled per employee and
day, ranked, and settled into a daily bonus report: a commission on every
employee's sales plus prizes for the best places.  Every job is a Spark
DataFrame plan, shared between batch tables and Structured Streaming.

Packages:

* ``functions`` -- column expressions (text cleaning, money, days, message codec)
* ``sources``   -- declared-schema readers and writers for topics, forms, reports
* ``operators`` -- DataFrame -> DataFrame building blocks (decode, totals, bonus, ...)
* ``plans``     -- whole jobs that read the tables under a folder and return a result
* ``streaming`` -- the continuous versions of those jobs
"""

__version__ = "0.1.0"
