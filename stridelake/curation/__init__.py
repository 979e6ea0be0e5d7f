"""Transform the bronze log into typed, deduplicated and flattened tables.

An *activity* is identified by a valid ``id``. Its *snapshots* are its bronze rows, one per load timestamp, and
the latest snapshot is its current state. Malformed values are parsed as null.
"""
