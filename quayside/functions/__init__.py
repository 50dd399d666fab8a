"""Column expressions: zoneless time arithmetic, exact rounding and geofences."""
