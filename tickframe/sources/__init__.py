"""Readers and writers: feed text, staging, daily tables and the workspace."""
