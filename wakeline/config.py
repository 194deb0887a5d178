"""Default parameters of the tracking workflow.

These values define what the fleet tracker selects and keeps. Every operator
takes them as keyword arguments, so a caller can change any of them.
"""

from __future__ import annotations

# Landing selection: landings on or after this date, with these gear codes
# (the pelagic gears) and catches of these species codes (pelagic species).
LANDINGS_SINCE = "2020-07-01"
PELAGIC_GEARS = (9, 10)
PELAGIC_SPECIES = (30, 31, 34, 36)

# Vessel ids always removed from, then always added to, the tracked fleet.
EXCLUDED_VIDS = (1972, 2903)
INCLUDED_VIDS = (1131, 2350)

# Vessel ids in this closed range are foreign vessels.
FOREIGN_VID_RANGE = (3700, 4999)

# Working area of the fleet, closed ranges in WGS 84 degrees.
AREA_LON = (-35.0, 30.0)
AREA_LAT = (50.0, 79.0)

# Reported speeds above this many knots are clamped to it.
SPEED_CAP_KNOTS = 12.0

# Every fix strictly east of this meridian counts as being in this harbour.
EAST_OVERRIDE_LON = 10.0
EAST_OVERRIDE_LABEL = "NOR"

# Calendar months of pings fetched before the run date, by record time.
LOOKBACK_MONTHS = 2

# Trips kept per transponder: 0 (newest) to KEEP_TRIPS - 1.
KEEP_TRIPS = 4

# Foreign or unregistered vessels not seen for this many days leave the map.
STALE_DAYS = 31

# Speed outlier rule: a leg is too fast above this many knots.
MAX_KNOTS = 25.0
EARTH_RADIUS_M = 6_371_008.8
METRES_PER_NAUTICAL_MILE = 1_852.0

# Display names of the last-position layer fields, in the dashboard's
# language: vessel, vessel id, time, speed and heading.
LAST_POSITION_LABELS = {
    "vessel": "Skip",
    "vid": "Nr",
    "time": "Tími",
    "speed": "Hraði",
    "heading": "Stefna",
}

# Collation for the vessel picker (ICU locale of Icelandic).
DIRECTORY_COLLATION = "is"

# Default run clock of the published examples and jobs.
DEFAULT_AS_OF = "2024-11-10 00:00:00"
