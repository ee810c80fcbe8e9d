"""Column expressions: recodes, bands, name cleaning, geometry checks."""
