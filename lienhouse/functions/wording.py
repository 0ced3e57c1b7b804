"""SQL expressions that format numbers for dashboard text."""

_UNITS = {"T": 10**12, "B": 10**9, "M": 10**6, "K": 10**3}


def compact(count: str) -> str:
    """Format a count in compact notation with at most one decimal place: `950`, `1.2K`, `3M`."""
    branches = []
    for suffix, unit in _UNITS.items():
        # Lower the threshold so a count that would round to 1000K is formatted as 1M.
        threshold = unit - unit // 20_000
        scaled = (
            f"string(CAST(CAST({count} AS DECIMAL(20, 0)) / {unit} AS DECIMAL(20, 1)))"
        )
        branches.append(
            f"WHEN {count} >= {threshold} THEN concat(replace({scaled}, '.0'), '{suffix}')"
        )
    return f"CASE {' '.join(branches)} ELSE string(bigint({count})) END"


def format_percent(fraction: str) -> str:
    """Format a fraction as a percentage with one decimal place: `72.3%`."""
    return f"format_string('%.1f%%', 100D * {fraction})"
