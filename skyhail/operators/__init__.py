"""Generic DataFrame transformations, independent of the flight and pickup domains."""
