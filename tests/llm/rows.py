"""Small corpora made up for the tests."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, line string, word string, bucket string, n string, text_key string, found_id string")


def prose(seed: int, words: int) -> str:
    """Words drawn from a made-up vocabulary; different seeds share no phrases."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(words))


def edited(text: str, seed: int, edits: int) -> str:
    draw, words = random.Random(seed), text.split()
    for i in draw.sample(range(len(words)), edits):
        words[i] = "changed"
    return " ".join(words)


def frame(spark, texts):
    """Documents from (doc_id, text) pairs, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "made-up", None if t is None else len(t), *["x"] * 7) for i, t in texts], SCHEMA)


# Null id, null text, empty text, white space, repeated rows, a tie in doc_id, marks only, a very long line.
ODD = [(None, prose(1, 30)), (1, None), (2, ""), (3, " \n\t "), (4, prose(4, 40)), (4, prose(4, 40)), (4, prose(5, 12)),
       (6, "?!\u0001 \u0000 \U0001f642"), (7, prose(7, 30_000)), (8, "one")]
