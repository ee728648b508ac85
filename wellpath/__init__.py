"""wellpath: employee wellness and commuting analytics on Spark.

The library turns HR records, declared sports, recorded activities, routing
replies and operational metrics into cleaned and reporting tables, commute
bonuses, wellness-day awards, notification messages and monitoring views.
Every operator is a function from DataFrames to DataFrames, so Catalyst plans
the whole job and the work runs on executors.
"""

__version__ = "0.1.0"
