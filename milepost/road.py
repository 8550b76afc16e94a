"""Constants for the road network and its position reports."""

# Position report fields, in the order they appear in a text line.
REPORT_FIELDS = ("time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos")
# Fields required to load a line; pos is optional.
REQUIRED_FIELDS = REPORT_FIELDS[:-1]
# Composite key identifying one direction of one segment.
LOCATION_KEYS = ("xway", "dir", "seg")

# Durations, in seconds.
REPORT_INTERVAL = 30
HOUR = 3_600
PERIOD = 36_000
DAY = 86_400
MAX_JOURNEY_SECONDS = 7_200

# Lane and direction codes. Lanes 1 to 3 are the travel lanes.
ENTRY_LANE = 0
EXIT_LANE = 4
EASTBOUND = 0
WESTBOUND = 1

# An expressway has 100 one-mile segments, with the city centre in the middle.
NUM_SEGMENTS = 100
CENTRE_SEGMENT = 50
FEET_PER_MILE = 5_280
KILOMETRES_PER_MILE = 1.609344
ROAD_LENGTH_FEET = NUM_SEGMENTS * FEET_PER_MILE

# Maximum speed reported by a working device, in miles per hour.
MAX_SPEED = 100
