import random

import pytest

from samples import ODD


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def corpus(spark, rng):
    """Function: a documents table of odd and given texts, with columns that could clash."""
    def make(*texts):
        rows = [(i, t, "xy"[i % 2], None if i == 3 else f"host{i % 3}", 7, "keep")
                for i, t in enumerate([*ODD, *texts])]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                           "shard int, id string")
    return make
