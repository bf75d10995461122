"""Transformations that build the five star schema tables from catalog records and log events."""
