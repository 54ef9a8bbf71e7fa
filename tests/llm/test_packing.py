"""Windows of the packing tiers, on document lengths made up for these tests."""

from __future__ import annotations

from collections import Counter

import numpy as np

from marquee.llm.packing import _SEQUENCE_BITS, STEP_TOKENS, TIERS, Packer, step_groups


def test_short_documents_get_short_windows():
    lengths = [600, *[300] * 5, *[100] * 60]
    pieces, rest = Packer().pack(lengths)
    windows = Counter(tier for *_, offset, tier, _ in pieces if offset == 0)
    assert windows[1024] == 1 and windows[512] > 1 and windows[128] > 30
    assert sum(piece[2] for piece in pieces) == sum(tier * n for tier, n in windows.items())
    assert sum(piece[2] for piece in [*pieces, *rest]) == sum(lengths)


def test_step_groups_hold_one_tier_and_equal_tokens():
    # Task numbers of a very large input; in each task, twice as many windows of a tier as one group holds.
    groups = Counter()
    for task in (0, 1, 262_144, 524_288, 786_432):
        for tier in TIERS:
            window = np.arange(2 * STEP_TOKENS // tier)
            for number in step_groups(task << _SEQUENCE_BITS, np.full(len(window), tier), window, TIERS).tolist():
                groups[number] += tier
    assert len(groups) == 5 * len(TIERS) * 2 and set(groups.values()) == {STEP_TOKENS}
