"""Sources and sinks: input tables, landing area, bronze tables, zone lookup."""
