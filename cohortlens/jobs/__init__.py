"""Jobs that read input, apply operators, write tables and return a report. All are safe to rerun."""
