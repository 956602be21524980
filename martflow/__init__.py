"""martflow: a Spark-native real-time warehouse for e-commerce behaviour logs and database change feeds.

The library turns two landed topics -- an app behaviour log and a database change feed -- into
clean fact tables, current dimension tables and 10-second event-time summaries. Every job is a
DataFrame transformation: the batch form runs over whole landed tables, the streaming form runs the
same operators on Structured Streaming micro-batches.

Layout:

* ``sources``    read landed topics and rule tables, parse and quarantine messages
* ``functions``  column expressions shared by the operators (JSON, time, money, tokenizing)
* ``operators``  DataFrame -> DataFrame building blocks (ordering, state, joins, windows)
* ``plans``      the jobs: compositions of operators over an input folder of tables
* ``streaming``  streaming runners with checkpointed sinks
"""

__version__ = "0.1.0"
