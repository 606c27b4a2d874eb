"""Named jobs: each reads the bank tables from a folder and returns its result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``.  Jobs that publish tables write them under the session's
shared work folder (``spark.checkpoint.dir``) and return the table read back.
Where a result can be stated in SQL, the SQL sits beside the job as a
constant, and the tests compare the two.
"""

import datetime as dt

# Fixed report date of the cleansing jobs, so reruns reproduce their results.
REPORT_DATE = dt.date(2026, 1, 1)
