"""Codes, labels and thresholds shared by every job.

Values that must match the source data and the dashboards verbatim are
collected here, each with a short note on what it is.
"""

# Zone code of open water: anchorage and transit outside every terminal fence.
SEA_ZONE = "FUORI_PORTO"

# Ship name stored when a feed message carries no ShipName key at all.
DEFAULT_SHIP_NAME = "Sconosciuta"

# The only feed message type that carries a usable position.
POSITION_REPORT = "PositionReport"

# Call status labels shown on the port-times report.
STATUS_IN_PORT = "IN PORTO"
STATUS_DEPARTED = "PARTITA"

# City given to a terminal zone discovered in staging but not yet described.
DISCOVERED_CITY = "Da definire"

# Geofence row kinds in the fence configuration table.
FENCE_TERMINAL = "terminal"
FENCE_COVERAGE = "coverage"
FENCE_FALLBACK = "fallback"

# Overstay thresholds in hours: the live view uses 48, the history report 72.
OVERSTAY_HOURS = 48
OVERSTAY_HOURS_HISTORY = 72

# Window of the live monitors, in hours.
RECENT_HOURS = 24

# A wait counts as significant above this many hours.
LONG_WAIT_HOURS = 1.0

# Width of the time buckets that split each vessel's track for parallel work.
TRACK_BUCKET_SECONDS = 86_400

# Terminals of this port known before any position arrives: (zone, terminal, city).
TERMINAL_SEED = [
    ("MOLO_EST", "Molo Est", "Porto Nuovo"),
    ("FUORI_PORTO", "In transito o in rada", "N/A"),
    ("PONTILE_NUOVO", "Pontile Nuovo", "Porto Nuovo"),
]

# Reporting clocks of the delivered warehouse. The stored port-call fact was
# last refreshed at WAREHOUSE_CLOCK; staging holds positions up to STAGING_CLOCK.
WAREHOUSE_CLOCK = "2026-03-01 00:00:00"
STAGING_CLOCK = "2026-05-01 00:00:00"
