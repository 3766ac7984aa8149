"""I/O for input tables, raw API responses, the monitor's store and scratch space."""
