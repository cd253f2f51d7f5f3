"""Structured Streaming jobs over landed tables read as streams.

Each job keeps its progress in a checkpoint folder so a restart neither
loses nor repeats input, and stores its result where batch jobs can read it.
"""
