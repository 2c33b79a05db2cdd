"""The warehouse models: dimensions, review facts and marts."""
