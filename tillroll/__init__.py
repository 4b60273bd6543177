"""tillroll: retail sales analytics on Spark.

Profiles and cleans landed sales feeds, validates and quarantines lines, models a
star schema, merges each batch into the previous warehouse, audits integrity and
produces the standard sales reports -- as a batch job or as files arrive.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune, push down and plan the work.
"""

__version__ = "0.1.0"
