"""Group spelling variants: words one letter away from a much more frequent word.

One inserted, deleted or replaced letter changes a word's letter counts by one letter more and one letter less at most,
so their L1 distance is at most two. The same holds for the counts within the first letters of both words, up to any
place, which tells many anagrams apart. Words of each length lie in k-d trees over these counts, and a search follows
only branches whose box a single edit can reach. It looks among words of its own length and of one letter less, so each
length pair is searched once. Letter order is then verified on whole words.

Trees come in two tiers. A small one over a sample of the words deals each length out to cells, and tasks grow their own
over the words of a cell. The sample decides only how the work is spread: every word is in one cell, and every search
visits all cells within its reach. Words are counted by grouped aggregation before any search.

Null texts hold no words. Repeated rows count again. Results don't depend on row order.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom._shipping import ship_by_value
from tradeloom.session import cut_lineage

#: Runs of letters of Western European languages.
LETTERS = r"[A-Za-z\x{C0}-\x{FF}]+"
#: Letters are counted in as many classes, by code point; the first letters of longer words count, as given.
CLASSES, COUNTED = 32, 64
#: Words in a leaf of the trees that tasks grow.
LEAF = 128


def letters_of(words: pd.Series, length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words.tolist(), f"<U{length}").view("<u4").reshape(len(words), length)


def letter_counts(letters: np.ndarray, length: int) -> np.ndarray:
    """Letter counts of the first ``length`` letters, and of the first half of them."""
    counts = np.zeros((2, len(letters), CLASSES), np.int16)
    first = min(length, COUNTED)
    for part, end in enumerate((first, first // 2)):
        for column in letters[:, :end].T:
            counts[part, np.arange(len(letters)), column % CLASSES] += 1
    return np.concatenate(counts, axis=1)


def grow(points: np.ndarray, size: int, leaves: list[np.ndarray], rows: np.ndarray | None = None):
    """A k-d tree with up to ``size`` points a leaf, more only if they are equal. A node is (dimension, highest value of the
    lower branch, lower branch, upper branch) or the number of a leaf; the rows of each leaf go to ``leaves``."""
    rows = np.arange(len(points)) if rows is None else rows
    here = points[rows]
    if len(rows) > size and (uneven := here.min(axis=0) < here.max(axis=0)).any():
        cut = np.minimum(np.median(here, axis=0).astype(int), here.max(axis=0) - 1)
        balance = np.where(uneven, np.abs((here <= cut).mean(axis=0) - 0.5), 1)
        at = int(balance.argmin())
        lower = here[:, at] <= cut[at]
        return at, int(cut[at]), grow(points, size, leaves, rows[lower]), grow(points, size, leaves, rows[~lower])
    leaves.append(rows)
    return len(leaves) - 1


def reach(tree, points: np.ndarray, edited: bool) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows): the leaf of each point, and if ``edited``, all leaves with points that one edit can reach."""
    todo = [(tree, np.arange(len(points)), np.full((len(points), 2, 2), not edited))]
    while todo:
        node, rows, spent = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        at, cut, lower, upper = node
        value, half = points[rows, at], at // CLASSES
        # Either side of the cut; the other one can be reached by one letter less or one more, each once.
        for branch, inside, across, kind in ((lower, value <= cut, value == cut + 1, 0), (upper, value > cut, value == cut, 1)):
            crosses = across & ~spent[:, half, kind]
            goes = inside | crosses
            after = spent[goes]
            after[crosses[goes], half, kind] = True
            todo.append((branch, rows[goes], after))


def odd_letters(counts: np.ndarray) -> np.ndarray:
    """A bit for each letter class that occurs an odd number of times, in the whole and in the first half. Words within an L1
    distance of two, in both, differ in four bits at most."""
    return np.packbits(counts % 2 == 1, axis=1).view("<u8")[:, 0]


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether the words of each row, of one length or one letter apart, differ by exactly one edit."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(shorter == longer[:, :length], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= length


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """(word, near, near_n) for all near words of a cell, both ways. Words of its own have ``held``; all others only search."""
    length = int(cell["length"].iloc[0])
    letters = letters_of(cell["word"][cell["held"]], length)
    leaves: list[np.ndarray] = []
    counts = letter_counts(letters, length)
    tree, bits = grow(counts, LEAF, leaves), odd_letters(counts)
    names, uses = cell["word"].to_numpy(object), cell["n"].to_numpy()
    places, pairs = np.flatnonzero(cell["held"]), [np.zeros((2, 0), np.int64)]
    sizes = cell["word"].str.len().to_numpy()
    for size in np.unique(sizes):
        asking = np.flatnonzero(sizes == size)
        asked = letters_of(cell["word"].iloc[asking], int(size))
        for low in range(0, len(asking), 8192):
            points = letter_counts(asked[low:low + 8192], length)
            own_bits = odd_letters(points)
            for leaf, rows in reach(tree, points, edited=True):
                for start in range(0, len(leaves[leaf]), LEAF):
                    others = leaves[leaf][start:start + LEAF]
                    a, b = np.nonzero(np.bitwise_count(own_bits[rows, None] ^ bits[others]) <= 4)
                    a, b = low + rows[a], others[b]
                    near = one_edit(letters[b], asked[a])
                    pairs.append(np.stack([asking[a[near]], places[b[near]]]))
                    if size > length:
                        pairs.append(pairs[-1][::-1])
    word, near = np.concatenate(pairs, axis=1)
    return pd.DataFrame({"word": names[word], "near": names[near], "near_n": uses[near]})


def near_words(words: DataFrame, cell_size: int = 8000, sample_size: int = 20_000) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n; each once) that are one edit apart, both ways."""
    total = words.count()
    share = min(1.0, sample_size / max(total, 1))
    sample = words.sample(share, seed=5).select(F.char_length("word").alias("length"), F.substring("word", 1, COUNTED).alias("start")).toPandas()
    trees = {}
    for length, rows in sample.groupby("length"):
        first = letters_of(rows["start"], min(int(length), COUNTED))
        trees[int(length)] = grow(letter_counts(first, int(length)), max(20, int(cell_size * share)), [])

    def deal(batches):
        for batch in batches:
            for size, rows in batch.groupby(batch["word"].str.len()):
                letters = letters_of(rows["word"].str[:COUNTED + 1], min(int(size), COUNTED + 1))
                for length in (int(size), int(size) - 1):
                    tree, points = trees.get(length, 0), letter_counts(letters, length)
                    home = np.full(len(rows), -1)
                    for leaf, at in reach(tree, points, edited=False):
                        home[at] = leaf if length == size else -1
                    for leaf, at in reach(tree, points, edited=True):
                        yield rows.iloc[at].assign(length=length, cell=leaf, held=home[at] == leaf)

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, length int, cell int, held boolean")
    return dealt.groupBy("length", "cell").applyInPandas(_near_in_cell, "word string, near string, near_n long")


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, run) for every longest run of letters in the whole texts of ``docs``, as written."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))


def spelling_variants(runs: DataFrame, min_letters: int = 6, min_uses: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``min_letters`` letters that occurs ``min_uses`` times.

    Words are the values of ``run`` with A-Z in lower case. A word's ``form`` is its most frequent near word, the first in
    code-point order among equals, if that occurs at least ``times`` as often; ``root`` is the last form of the chain.
    """
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    counted = runs.select(word.alias("word")).filter(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = cut_lineage(counted.filter(F.col("n") >= min_uses))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    chosen = F.when(F.col("_best.form_n") >= times * F.col("n"), F.col("_best"))
    formed = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen.alias("_form"))
    formed = cut_lineage(formed.select("word", "n", "n_near", "_form.form", "_form.form_n"))

    # Each round follows twice as many forms; every form is `times` as frequent as the last, so chains are short.
    roots = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if roots.filter("_moved").isEmpty():
            break
        roots = roots.drop("_moved")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all stored documents."""
    return spelling_variants(letter_runs(spark.read.parquet(f"{data_dir}/documents.parquet")))


ship_by_value(__name__)
