"""Skirmish: proximity detection, a three-zone data lake and analytics for a location-based game."""

__version__ = "0.1.0"
