"""Random strings are found among identifiers, whose share in the text is larger."""

import random

import pytest

from fieldnote.llm import secrets

WORDS = ("buffer connection request timeout handler session archive retry limit project customer invoice service "
         "river quality station sensor report monthly backup server account").split()


@pytest.fixture(scope="module")
def found(spark):
    # Strings and identifiers made up for the test; none is a real key.
    rng = random.Random(3)

    def identifier():
        parts = rng.choices(WORDS, k=rng.randint(2, 4))
        style = rng.randrange(4)
        if style == 0:
            return "_".join(parts)
        if style == 1:
            return parts[0] + "".join(p.title() for p in parts[1:])
        return ("-" if style == 2 else "/").join(parts) + f"-{rng.randint(1990, 2030)}"

    planted = [("".join(rng.choices(rng.choice(secrets.ALPHABETS), k=length)), length) for length in [24, 40, 60] * 40]
    docs = [(i, f"see {identifier()} or {identifier()} then {value} and {identifier()} é {identifier()}")
            for i, (value, _) in enumerate(planted)]
    rows = secrets.find_secrets(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    return planted, docs, {r.doc_id: [*r.found, *r.added] for r in rows}


def test_random_strings_are_found(found):
    planted, _, spans = found
    caught = [any(value in s.value or s.value in value for s in spans[i]) for i, (value, _) in enumerate(planted)]
    assert sum(caught) >= 0.9 * len(planted)


def test_identifiers_are_left_alone(found):
    planted, docs, spans = found
    wrong = [s.value for i, (value, _) in enumerate(planted) for s in spans[i] if s.value not in value and value not in s.value]
    assert len(wrong) <= 0.01 * 4 * len(docs), wrong
    assert all(docs[i][1][s.start:s.end] == s.value for i in spans for s in spans[i])
