"""Structured Streaming jobs over feeds of lookup attempts and completed lookups.

The jobs deduplicate rows and accept arbitrarily late data, so their results do not depend on arrival
order or batching. For that reason they set no watermark. A caller that can bound the lateness of
lookups may set one on ``resolved_at``; state for older ids and windows is then evicted.
"""
