"""Jobs that process revisions to case counts."""
