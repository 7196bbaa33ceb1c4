"""Transform raw, versioned source tables into twelve conformed tables as of a given date."""
