"""Readers: tables, line files and streams, message topics, JDBC and user-written sources."""
