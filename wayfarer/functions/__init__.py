"""Column expressions: device families, date parsing and calendars, bins, score arrays."""
