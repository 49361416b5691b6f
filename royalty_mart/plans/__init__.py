"""Table builds, reports and load jobs of the mart."""
