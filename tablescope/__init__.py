"""tablescope: make sense of unfamiliar tables at scale with Spark.

Clean a table (standard names, duplicate removal, mean and mode filling),
score its quality, profile its columns, work out measures, categories and
dates, compute the data behind eight chart types, read uploaded CSV files and
workbooks, and answer plain-English questions, such as for the takings of one town in two years, for
a whole table of questions at once.

Python functions that run on executors are shipped with the job by value, so
executors need PySpark but not this package. Installing it works as well.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
