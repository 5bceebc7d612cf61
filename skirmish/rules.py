"""The game's fixed rules and limits."""

# Opposing players strictly closer than this raise an alert.
ALERT_RADIUS_M = 50.0

# Bracelet reporting interval. Readings that arrive in the same interval form one arrival round.
REPORT_INTERVAL_MS = 15_000

# Target latency from a reading to its alert being written to the database.
DETECTION_TARGET_MS = 15_000

# Maximum absolute difference between event time and arrival time for a reading to count as timely.
MAX_CLOCK_OFFSET_MS = 600_000

# Maximum expected delay between an alert and its combat result.
ANSWER_TARGET_MS = 300_000

# Column widths of the operational database, in characters.
MAX_DEVICE_LENGTH = 64
MAX_FACTION_LENGTH = 32

# The status that a bracelet reports when it needs charging.
LOW_BATTERY = "LOW_BATTERY"

# Name and partition count of the topic that bracelets publish to.
TOPIC_NAME = "positions"
TOPIC_PARTITIONS = 6
