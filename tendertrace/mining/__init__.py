"""Process mining: maps, traces, conformance, timing and model discovery."""
