"""Pure DataFrame transformations for the monitor, with no table I/O or system clock access."""
