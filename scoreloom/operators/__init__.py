"""Pure DataFrame transformations, with no table I/O and no dependency on the current time."""
