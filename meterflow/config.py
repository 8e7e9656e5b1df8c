"""Fixed constants of the metering domain.

Values that define the device protocol and dashboard arithmetic live here so
that every job uses the same numbers.
"""

# Liters to US gallons, as the dashboard converts usage.
GALLONS_PER_LITER = 0.2641722

# Flat water price in dollars per gallon used for cost estimates.
DOLLARS_PER_GALLON = 0.0197

# Relative change at or below which a comparison is called neutral.
NEUTRAL_CHANGE = 0.05

# A candidate report row replaces a stored one only if it shows more water by this many liters.
MERGE_EPSILON = 1e-6

# Liters in a report are rounded to this many decimal places.
LITERS_DECIMALS = 5

# Device protocol: a falling switch edge must stay low this long to count as a pulse.
DEBOUNCE_HOLD_MS = 300
# A batch of pulses is published this many seconds after its first pulse ...
BATCH_MAX_WAIT_S = 60
# ... or as soon as it holds this many pulses.
BATCH_MAX_PULSES = 20
# An idle device still publishes a snapshot after this many seconds.
HEARTBEAT_S = 4 * 3600
# The first snapshot of a device reports this period, in seconds.
FIRST_PERIOD_S = 3600
# Largest counter value a device accepts in an overwrite request.
COUNTER_MAX = 2147483647
# Device counters are unsigned 32-bit; a wrapped subtraction is off by this.
COUNTER_WRAP = 2 ** 32

# Time zone used when a caller names none.
DEFAULT_TZ = "US/Pacific"

# Reporting instant of the bundled jobs in ``meterflow.plans``; pass ``as_of`` to
# report at any other instant.
DEFAULT_AS_OF = "2024-03-31 20:20:00"
