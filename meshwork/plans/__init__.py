"""Whole jobs: each reads a folder of Parquet tables and returns its result DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet`` files.
Jobs that must leave files behind (tab-separated stages, reports, saved rounds)
write them to a fresh folder under the session's shared checkpoint folder.
"""
