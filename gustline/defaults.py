"""Default thresholds for the standard reports. Operators accept each as an argument."""

from datetime import date

# A gap of at least this many seconds between readings is an outage.
OUTAGE_GAP_S = 300

# Calendar reports ignore earlier readings, which come from consoles whose clock was never set.
ANALYSIS_START = date(2023, 1, 1)

# Readings dated outside [MIN_VALID_DATE, MAX_VALID_DATE) indicate an incorrect station clock.
MIN_VALID_DATE = date(2010, 1, 1)
MAX_VALID_DATE = date(2040, 1, 1)

# Sentinel end date for an open reporting segment (one with no later segment).
DEFAULT_END_DATE = date(2050, 1, 1)

# Time zone for local dates and times, unless a report uses per-station time zones.
DEFAULT_TIMEZONE = "America/Los_Angeles"

# Number of entries in the "longest" and "rainiest" rankings.
DEFAULT_TOP_K = 5

# Minimum duration for a wind or rain run to be reported.
MIN_WIND_RUN_S = 1800
MIN_RAIN_RUN_S = 600

# Inclusive thresholds for the named weather conditions.
WARM_F = 50.0
COLD_F = 45.0
BREEZY_MPH = 5.0

# Inclusive (min, max) bounds for values from a working sensor.
VALID_RANGES = {
    "tempf": (-60, 140),
    "humidity": (1, 100),
    "winddir": (0, 360),
    "windspeedmph": (0, 200),
    "windgustmph": (0, 200),
    "baromrelin": (25, 33),
}

# Number of nearest neighbours per station, and the search radius.
NEIGHBOUR_COUNT = 5
NEIGHBOUR_RADIUS_KM = 25.0

# A rain gauge contributes to rainfall map points within this radius.
MAP_RADIUS_KM = 25.0

# Seconds between compactions while the collector is running.
COMPACTION_INTERVAL_S = 60
