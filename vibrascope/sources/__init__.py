"""Readers for recordings, stored tables, image folders and JDBC."""
