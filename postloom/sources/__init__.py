"""Readers and writers: input tables, exports, partitioned tables and the catalog."""
