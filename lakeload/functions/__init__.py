"""Column expressions shared by operators: fingerprints, batch order, key and text parsing."""
