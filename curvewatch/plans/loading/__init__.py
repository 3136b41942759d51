"""Jobs that validate raw datasets, load them into tables and keep those tables up to date."""
