"""Tables of frequent keys are no larger than their keys need, and have all of them."""

import numpy as np
import pytest

from hearth.llm import ngrams


@pytest.mark.parametrize("count", [0, 1, 20_000])
def test_table_grows_with_its_keys(spark, count):
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 1 << ngrams.KEY_BITS, count)
    table = ngrams.flags(spark.createDataFrame([(k,) for k in keys.tolist()], "key long"))
    assert table.nbytes <= max(8, 2 * ngrams.FLAGS_A_KEY * count / 8)
    assert ngrams.flagged(table, keys).all()
    others = np.setdiff1d(rng.integers(0, 1 << ngrams.KEY_BITS, 100_000), keys)
    assert np.mean(ngrams.flagged(table, others)) < 0.01
