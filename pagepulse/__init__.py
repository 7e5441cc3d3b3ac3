"""pagepulse: Spark jobs over a feed of wiki page-creation events.

The package turns raw feed frames and topic records into a typed event
history, keeps three lookup tables, builds hourly report snapshots, and
answers lookups and whole tables of requests, in batch and as Structured
Streaming queries.
"""
