"""Data sources and sinks: schemas, readers, typed views and transactional tables."""
