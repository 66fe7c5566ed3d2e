"""Run parameters of the scheduled jobs: the clocks and filter values a run
uses.  Clocks are parameters, never read from the wall clock, so a run can be
repeated exactly."""

# The run's date: ranges end here and the daily catch-up loads up to it.
TODAY = "2027-01-10"
# The single load time a merge stamps on closed and inserted versions.
LOAD_TS = "2027-01-10 06:00:00"
# The mart starts at this event time.
MART_START = "1950-01-01 00:00:00"
# The feed returns at most this many events per request.
FEED_LIMIT = 20000
# The backfill's two ranges: one unsplit window before 1950, then split windows.
BACKFILL_FIRST_DAY = "1568-01-01"
BACKFILL_SPLIT_DAY = "1950-01-01"
