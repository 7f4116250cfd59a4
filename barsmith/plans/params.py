"""Fixed instants that the scheduled jobs run with.

Clocks are parameters of the operators; these are the values the standard
runs of the jobs use, so that reruns over the same tables give the same rows.
"""

from datetime import date, datetime

# Instant of the time-travel reads of bars and mart.
AS_OF_LOADS = datetime(2026, 6, 30, 23, 59, 59)
# Loads after this instant mark the stocks the incremental mart refresh rebuilds.
CHANGED_SINCE = datetime(2026, 12, 1, 0, 0, 0)
# Instant of the snapshot run.
SNAPSHOT_AS_OF = datetime(2027, 1, 9, 6, 0, 0)
# Instant of the point-in-time history read.
HISTORY_AS_OF = datetime(2026, 10, 15, 0, 0, 0)
# The two snapshot runs compared by the history diff.
DIFF_OLD_RUN = datetime(2026, 11, 30, 23, 12, 15, 90871)
DIFF_NEW_RUN = datetime(2026, 12, 31, 23, 9, 58, 446213)
# "Today" of the data-quality checks; dates after its midnight are in the future.
CHECK_TODAY = date(2027, 1, 10)
# The symbol that stands for the whole market.
BENCHMARK = "IDX0"
# Instants of the yearly runs that build a history from nothing.
YEAR_ENDS = tuple(datetime(year, 12, 31, 23, 59, 59) for year in (2024, 2025, 2026))
