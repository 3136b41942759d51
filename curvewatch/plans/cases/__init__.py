"""Jobs that process daily case counts."""
