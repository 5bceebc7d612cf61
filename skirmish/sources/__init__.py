"""Data sources and sinks: the topic, the operational database, the lake and exported snapshots."""
