"""Video-engagement metrics on Spark.

Raw JSON behaviour events (click, like, comment, share) are landed in a
date-partitioned raw layer, cleaned into a typed detail layer, summarised
per video and day, and ranked into daily leaderboards.  The same column
expressions drive the live jobs, which count clicks and distinct clickers
per video in event-time windows and rank the most-clicked videos of every
closed window.

Subpackages:

* ``functions``  column expressions: JSON parsing, event time, windows.
* ``sources``    the topic dump and the layered warehouse on Parquet.
* ``operators``  cleaning, aggregation, ranking and the lateness rule.
* ``plans``      the jobs built from them (daily warehouse, live replay).
* ``streaming``  Structured Streaming versions of the live and landing jobs.
"""

__version__ = "0.1.0"
