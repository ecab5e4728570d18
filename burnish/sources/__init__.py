"""Readers and writers for table files, raw deliveries, predefined tables and keyed tables."""
