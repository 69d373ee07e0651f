"""Similar sets always share a part key, however their elements differ."""

import numpy as np
import pytest

from campaignlens.llm.jaccard_join import part_keys


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("size", [1, 4, 5, 9, 10, 23, 64, 350, 2000])
def test_sets_at_the_threshold_share_a_key(size, percent):
    rng = np.random.default_rng(size)
    for _ in range(40):
        values = rng.integers(0, 1 << 63, 2 * size, np.uint64)
        # the fewest shared elements that still reach the threshold, for a random split of the rest
        extra = size * (100 - percent) // percent
        own = int(rng.integers(0, extra + 1))
        shared = size - own
        while 100 * shared < percent * (size + extra - own):
            extra -= 1
            own = min(own, extra)
            shared = size - own
        left = np.sort(values[:size])
        right = np.sort(np.concatenate([values[:shared], values[size:size + extra - own]]))
        keys = [np.concatenate(part_keys(side, percent)) for side in (left, right)]
        assert len(np.intersect1d(*keys))
