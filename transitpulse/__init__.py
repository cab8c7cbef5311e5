"""transitpulse: public-transport performance analytics on Apache Spark.

Loads snapshots of a trip-update feed and a service-alert feed, conforms their
drifting schemas to two warehouse tables, and computes punctuality, delay,
alert and data-quality reports as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
