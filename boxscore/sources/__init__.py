"""Feed reading, landing, season scans and the versioned warehouse."""
