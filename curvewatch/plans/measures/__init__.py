"""Jobs that analyze government measures and the outcomes while they were active."""
