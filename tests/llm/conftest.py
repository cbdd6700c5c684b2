"""Documents with awkward rows. All texts are made up for the tests."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, size string, kept string"


def made_up_texts() -> list[str | None]:
    """Plain, copied, nearly copied, repetitive, empty and very long texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(800)] + ["Él", "don't", "naïve", "a-b", "x1", "日本"]
    plain = [" ".join(rng.choice(words) for _ in range(rng.randrange(25, 90))) for _ in range(25)]
    near = [t.replace(t.split()[9], "changed", 1) for t in plain[:5]]
    spaced = [t.replace(" ", "  \n", 3) for t in plain[5:8]]
    shared = plain[20] + " " + plain[21]
    return [*plain, *near, *spaced, *plain[:4], plain[0], "la " * 300, "ab" * 200, f"one {shared}", f"two {shared} end",
            None, "", " \t\n", "a", "a", "A b", "x\u00a0\u2003 y  z\n\n q", " ".join(rng.choice(words) for _ in range(9000))]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with null languages and sources, a source with most rows, and two columns named like results."""
    rows = [(i, t, (None, "en", "de")[i % 3], None if i % 7 == 0 else "big" if i % 3 else f"s{i % 4}", "x", "y")
            for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
