"""Made-up texts for the tests of the corpus operators."""

import random

#: Odd texts that every operator must take: missing, empty, blank, short, repeated, very long.
ODD = [None, "", " \n\t ", "One", "One", "ünï x-y", "a b " * 20_000]


def prose(rng: random.Random, n: int) -> str:
    """Made-up text of n words."""
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))
