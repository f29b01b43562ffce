"""Collection and analysis of telemetry from fleets of meteorological stations, on Spark."""

__version__ = "0.1.0"
