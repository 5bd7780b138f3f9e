"""Readers and writers for Parquet exports, snapshots, JSON documents, the daily log and JDBC."""
