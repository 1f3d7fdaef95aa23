"""Default parameters of the packaged jobs.

Operators take every parameter explicitly; the jobs over a data directory use
these values.  ``AS_OF`` is the instant the clock-relative views are evaluated
at: it sits at half past an hour, after the newest stored forecast vintage.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.datetime(2025, 4, 1, 0, 30, tzinfo=dt.timezone.utc)
VERIFICATION_CUTOFF_HOURS = 168
MIN_PAIRS = 30
TOP_K = 5
RECENT_RUNS = 20
HORIZON_HOURS = 72
#: Corrections are learned from readings before this instant and shown on forecasts issued from it on.
SPLIT_AT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
