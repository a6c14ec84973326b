"""Find for each name the most common other name that one edit of a word or letter leads to.

Names meet under the hashes of their edited forms. An edit leaves out one word of three or more, or changes one letter of
a word of four or more letters; numbers and sizes tell products apart and stay. Only numbers travel: 64-bit hashes of the
forms, and each name's place in the order of preference. Each form's rows give their greatest and smallest places; no pairs
of names are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom._shipping import ship_by_value

#: How a name comes to a form: whole, with something left out, or with a letter blanked out.
WHOLE, EDITED, BLANK = range(3)


def edited_forms(name: str) -> Iterator[tuple[str, int]]:
    """(form, role) of a name whose words are parted by one space. Names one edit apart have a form in common that is whole
    for one and edited for the other, or blanked out at the same place in both. Forms with a letter changed have a bar."""
    yield name, WHOLE
    words = name.split(" ")
    for i, word in enumerate(words):
        rest = " ".join(words[:i] + words[i + 1:])
        if len(words) >= 3:
            yield rest, EDITED
        if len(word) >= 4 and word.isalpha():
            yield f"{rest}|{word}", WHOLE
            for at in range(len(word)):
                yield f"{rest}|{word[:at]}{word[at + 1:]}", EDITED
                yield f"{rest}|{word[:at]}?{word[at + 1:]}", BLANK


def _hashed_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 2000):
            names = batch.iloc[start:start + 2000]
            keys, kinds, sizes = [], [], []
            for name, scope in zip(names["name"], names["scope"].to_numpy().view(np.uint64).tolist()):
                before = len(keys)
                for form, role in edited_forms(name):
                    keys.append(xxhash.xxh3_64_intdigest(form, scope))
                    kinds.append(role if "|" in form else role + 4)
                sizes.append(len(keys) - before)
            kinds = np.array(kinds, np.int8)
            yield pd.DataFrame({"form": np.array(keys, np.uint64).view(np.int64), "role": kinds % 4, "of_word": kinds >= 4,
                                "place": np.repeat(names["place"].to_numpy(), sizes)})


def nearest_names(names: DataFrame) -> DataFrame:
    """(place, near, of_word) for each of ``names`` (scope, name, place) with another one edit away in its scope: the greatest
    place of such a name, and whether the edit is of a word. ``scope`` is a number; places are unique in it."""
    forms = names.select("scope", "name", "place").mapInPandas(_hashed_forms, "form long, role byte, of_word boolean, place long")
    same = Window.partitionBy("form")

    def among(pick, role):
        return pick(F.when(F.col("role") == role, F.col("place"))).over(same)

    met = forms.select("*", among(F.max, WHOLE).alias("whole"), among(F.max, EDITED).alias("edited"), among(F.max, BLANK).alias("most"), among(F.min, BLANK).alias("least"))
    # Both sides of each meeting learn of the greatest place on the other side.
    near = F.when(F.col("role") == WHOLE, F.col("edited")).when(F.col("role") == EDITED, F.col("whole")).when(
        F.col("place") == F.col("most"), F.col("least")).otherwise(F.col("most"))
    links = met.select("place", near.alias("near"), "of_word").filter("near <> place")
    return links.groupBy("place").agg(F.max(F.struct("near", "of_word")).alias("_best")).select("place", "_best.*")


ship_by_value(__name__)
