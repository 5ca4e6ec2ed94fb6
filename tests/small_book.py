"""A test book small enough to verify valuations by hand. All names and codes are synthetic.

Ann holds one position for each USD conversion method, plus a bond. Bo holds a currency pair with
no rate, Cy holds one with a stale rate, and Di has no positions.
"""

from datetime import datetime

from spotbook.sources.tables import FX_POSITIONS, INVESTORS, POSITIONS, RATES

NOON = datetime(2025, 3, 14, 12)

SMALL_BOOK = {
    RATES: [
        ("AAA/USD", "2025-03-14 09:00", 1.1),
        ("USD/BBB", "2025-03-14 09:00", 110.0),
        ("CCC/USD", "2025-03-14 09:00", 1.3),
        ("USD/CCC", "2025-03-14 10:00", 0.7),
        ("AAA/CCC", "2025-03-14 09:00", 0.85),
        ("OLD/USD", "2025-03-12 09:00", 2.0),
    ],
    INVESTORS: [(1, "Ann"), (2, "Bo"), (3, "Cy"), (4, "Di")],
    POSITIONS: [
        (1, 1, "FX_SPOT", "AAA/USD", "2025-03-01"),
        (2, 1, "FX_SPOT", "USD/BBB", "2025-03-01"),
        (3, 1, "FX_SPOT", "AAA/CCC", "2025-03-01"),
        (4, 2, "FX_SPOT", "AAA/USD", "2025-03-01"),
        (5, 2, "FX_SPOT", "ZZZ/USD", "2025-03-01"),
        (6, 3, "FX_SPOT", "OLD/USD", "2025-03-01"),
        (7, 1, "BOND", "AAA/USD", "2025-03-01"),
    ],
    FX_POSITIONS: [
        (1, "AAA", "USD", 10000, "1.05"),
        (2, "USD", "BBB", 1000, 100),
        (3, "AAA", "CCC", 1000, "0.8"),
        (4, "AAA", "USD", 1, 1),
        (5, "ZZZ", "USD", 2, 1),
        (6, "OLD", "USD", 10, 1),
    ],
}
