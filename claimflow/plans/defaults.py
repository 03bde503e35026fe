"""Run parameters used when a job is started without explicit ones.

They describe the nominal daily run: captures land at 05:30 and the
reconciliation starts at 06:00.  Jobs take all of them as arguments.
"""

import datetime as dt

# Nominal run time of the daily jobs; "today" is its date.
AS_OF = dt.datetime(2024, 6, 30, 6, 0, 0)
# Start of the weekly audit report period.
REPORT_START = dt.datetime(2024, 5, 1)
# Month of the monthly audit reports (its first day).
REPORT_MONTH = dt.datetime(2024, 5, 1)
# Products of the work-queue system.
SOAT, APE = "SOAT-SE", "VIDA-APE"
# Audit programs.
AMBU, MAOS = "AMBU", "MAOS"
# Actor recorded on registry rows the jobs add.
ACTOR_ID = 1001
