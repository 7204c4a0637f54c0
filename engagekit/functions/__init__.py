"""Column expressions: title hooks, posting time, encodings and numeric cleaning."""
