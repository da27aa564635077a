"""Structured Streaming jobs that incrementally update lake tables.

Every job takes streaming DataFrames and a lake, and returns the started query. By default it
processes all available data and stops; given a trigger interval, such as ``"1 minute"``, it keeps
running. Restarted on the same lake, it resumes from its checkpoint with no lost or duplicate rows.

No job sets a watermark, because corrections arrive days late and labels weeks late, and none may be
dropped. State that grows with payment volume is limited to keys and stored on disk in RocksDB.
"""
