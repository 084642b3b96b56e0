"""Structured Streaming jobs over the trip tables.

Each job takes a streaming DataFrame and a warehouse, and returns a ``DataStreamWriter``; the caller
sets the trigger and starts it. Jobs do not use watermarks, because events can arrive weeks late and
none may be dropped. Per-trip state is stored in warehouse tables instead. Functions that take
``(spark, data_dir)`` replay a stored table through a job and return its final output.
"""
