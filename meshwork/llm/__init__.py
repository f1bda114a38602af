"""Operators for preparing training text: filtering, deduplication, scoring, packing, formatting.

Each module holds one operator with its own general interface; :mod:`meshwork.llm.jobs`
applies them to a folder of tables.
"""
