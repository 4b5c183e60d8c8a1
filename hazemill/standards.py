"""Limits and conventions shared by all jobs. Concentrations are in µg/m³."""

POLLUTANT = "pm10"

# Turkish national and WHO daily PM10 limits. A value equal to a limit counts as an exceedance.
TR_LIMIT = 50.0
WHO_LIMIT = 15.0

# Values at or above the cap are instrument errors. They are stored, but most reports exclude them.
VALUE_CAP = 1000.0

# Reading timestamps are stored as local time in this time zone.
LOCAL_ZONE = "Europe/Istanbul"

# Minimum number of readings required to report a city's mean.
MIN_SAMPLES = 5

# Default and maximum trailing window lengths, in days.
WINDOW_DAYS = 7
MAX_WINDOW_DAYS = 60

# A delivery is late this long after the start of its day; a sensor is considered inactive this
# long after its last delivery.
LATE_HOURS = 72
SILENCE_HOURS = 72

# The two years that the trend reports compare.
TREND_YEARS = (2016, 2022)

# Stations within this distance are neighbours and are assumed to measure the same air mass.
NEIGHBOUR_KM = 5.0

# A series whose range is below this is treated as constant, so no model can be fitted to it.
FLAT_RANGE_TOLERANCE = 1e-6

DAYS_PER_YEAR = 365.25
