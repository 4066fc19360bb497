"""Streaming queries that update tables as records arrive.

Files can arrive weeks late and snapshots out of order. Late rows must not be dropped, so no
stream uses a watermark. Results do not depend on arrival order, batch boundaries or restarts.
"""
