"""DataFrame-to-DataFrame operators: rollups, conforming, merges, reports and lookups."""
