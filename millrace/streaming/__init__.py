"""Tables that Structured Streaming keeps up to date as scans, orders and waste pages arrive.

Late-arriving data is always processed, so no stream uses a watermark. Each stream stores its
checkpoint and output table in one directory, and resumes from there after a restart.
"""
