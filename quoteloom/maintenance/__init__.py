"""Batch jobs that build, correct and migrate stored tables and topics."""
