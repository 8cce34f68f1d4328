"""Jobs that build, merge and validate stored tables."""
