"""Tables updated incrementally with Structured Streaming.

Deliveries may arrive years late, so no stream uses a watermark or drops late data. Every job processes
the available data and stops; rerun it with the same ``output`` to resume from its checkpoint.
"""
