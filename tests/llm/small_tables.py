"""Small tables for the tests; all texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id bigint, text string, ids string, id int, words int"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


def documents(spark, texts: dict, repeated: int | None = None):
    """Documents with extra columns whose names clash with those that the operators use inside."""
    rows = [(key, text, "x", 1, None) for key, text in texts.items()]
    if repeated is not None:
        rows.append((repeated, texts[repeated], "x", 1, None))
    return spark.createDataFrame(rows, DOCUMENTS)


ODD_TEXTS = {1: None, 2: "", 3: " \n\t ", 4: "a", 5: "!!!", 6: "日本語 text　with  wide space\n", None: "no id",
             7: "x" * 3000, 8: "it's we'll 'RE ''s 12ab²"}
