"""Readers and writers: tables, message topics, files and JDBC."""
