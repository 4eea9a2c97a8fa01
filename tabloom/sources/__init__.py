"""Sources and sinks: stored tables, raw text lines, quote-aware CSV lines, typed fields."""
