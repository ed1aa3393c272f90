"""leadsmith: business-prospect analytics on Spark.

Turns archived web pages (city lists, map searches, business listings and
business websites) into a scored lead table, keeps a per-run lead history,
and answers the search, paging, summary, export and run-monitoring queries
a lead dashboard needs, in batch or with Structured Streaming.

Every public operator is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst can prune, push down and fuse them.
Python runs on executors only to tokenize HTML (inside ``mapInArrow``) and
inside the stateful streaming folds.
"""

__version__ = "0.1.0"
