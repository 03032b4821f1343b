"""filmrank: movie rating analytics and recommendations as Spark DataFrame jobs.

Sub-packages:

* ``sources``    readers, parsers and sinks (typed tables, raw upload lines,
                 rating messages, exported recent-rating lists)
* ``functions``  column expressions (text parsing, months, vectors, hashing)
* ``operators``  DataFrame-to-DataFrame building blocks (statistics, ranking,
                 tags, similarity, collaborative filtering, content features,
                 real-time scoring)
* ``plans``      end-to-end batch jobs that read and write stored tables
* ``streaming``  Structured Streaming jobs over the rating message stream
"""

__version__ = "0.1.0"
