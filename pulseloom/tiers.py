"""Tiered compaction: determine which numbered parts of a growing table are live without listing files.

Parts are numbered from 1. Every 8th part compacts the previous 7, every 64th the previous 63, and so on.
Both the number of rewrites per row and the number of parts a reader opens therefore grow logarithmically.
"""

FAN_IN = 8


def get_live_parts(latest_part: int) -> list[int]:
    """Return the parts that together hold all data up to ``latest_part``, oldest first."""
    parts = []
    while latest_part:
        parts.insert(0, latest_part)
        latest_part -= _count_covered_parts(latest_part)
    return parts


def get_parts_to_compact(part: int) -> list[int]:
    """Return the live parts that must be compacted into the given new part."""
    return [
        live_part
        for live_part in get_live_parts(part - 1)
        if live_part > part - _count_covered_parts(part)
    ]


def slot(part: int) -> int:
    """Return a slot number not used by any part that is live before this one, for tables that reuse folders."""
    return part % (FAN_IN * _count_covered_parts(part))


def _count_covered_parts(part: int) -> int:
    return FAN_IN * _count_covered_parts(part // FAN_IN) if part % FAN_IN == 0 else 1
