"""Structured Streaming jobs that keep warehouse tables up to date.

Records can arrive days late and must still be processed, so no job uses a watermark. Results are
independent of arrival order, batch boundaries and restarts.
"""
