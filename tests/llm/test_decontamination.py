import random

import pytest
from podiumcast.llm.decontamination import SeedConfig


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss a window"):
        SeedConfig(masks=("#######",))
