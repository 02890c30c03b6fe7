"""Column expressions: keys, targets, decisions, losses and schedules."""
