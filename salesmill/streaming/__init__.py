"""Structured Streaming jobs that keep the lake tables up to date.

Each job returns a ``DataStreamWriter`` with its sink and checkpoint configured. Pass it to ``runner.run_available_now``
to process all available data and stop, or set a trigger and call ``start()`` to keep it running.
"""
