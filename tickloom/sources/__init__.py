"""Data sources and sinks: landed tables, stored tables and topics."""
