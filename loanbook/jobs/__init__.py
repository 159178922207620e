"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
Parquet tables, loads what it needs and returns the result DataFrame.

The reporting date defaults to 2026-06-30, the day the books close; every
job accepts another ``as_of``.
"""

import datetime as dt

REPORT_DATE = dt.date(2026, 6, 30)
