"""Turn polls of manually maintained spreadsheets into clean tables and change alerts with Spark."""

__version__ = "0.1.0"
