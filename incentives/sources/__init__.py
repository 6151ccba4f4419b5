"""Readers and writers with declared schemas: the order topic (as exported
files or Kafka), order forms, policies, settle requests, reports and tables."""
