"""Groups spelling variants: words that differ by one letter from a far more frequent one.

The words of a part of the vocabulary are the paths of a minimised acceptor. It is
composed with a transducer that changes, adds or removes exactly one letter, and
with itself again; the paths that all three accept are the near pairs. States that
accept the same endings are one state, so the common endings of two states are
found once, however many words lead there.

The vocabulary is divided by initial states. Two near words agree in their first or
in their last half, so each word is filed under both halves, and composing starts in
the state that the shared half leads to. Parts that are still large are halved again
in the same way, until every part fits into a task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.session import stored

#: Words from which a part is divided again.
PART_WORDS = 20_000
#: Words that a task composes at a time, in whole parts.
SLICE_WORDS = 50_000
#: The mark after a word's last letter, and the state it leads to.
END, DONE = "", 0


class Acceptor:
    """A minimised acceptor with an initial state for each part of a vocabulary.

    States are numbered after the states they lead to. ``after[state]`` gives for each
    letter the next state and how many words of ``state`` come before those of this
    letter, so that a path also tells the place of its word in order."""

    def __init__(self) -> None:
        self.after: list[dict[str, tuple[int, int]]] = [{}]
        self.sizes = [1]
        self.numbers: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def state(self, letters: dict[str, int]) -> int:
        """The state with these letters and next states; there is one of each kind."""
        kind = tuple(letters.items())
        if kind not in self.numbers:
            after, size = {}, 0
            for letter, target in kind:
                after[letter] = target, size
                size += self.sizes[target]
            self.numbers[kind] = len(self.after)
            self.after.append(after)
            self.sizes.append(size)
        return self.numbers[kind]

    def add(self, words: list[str]) -> int:
        """The initial state of a part: different words in order."""
        path: list[dict[str, int]] = [{}]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                done = self.state(path.pop())
                path[-1][last[len(path) - 1]] = done

        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            close(same)
            path.extend({} for _ in word[same:])
            path[-1][END] = DONE
            last = word
        close(0)
        return self.state(path[0])

    def common(self, left: int, right: int) -> list[tuple[int, int]]:
        """The endings that both states accept, by their places."""
        if left == right:
            return [(i, i) for i in range(self.sizes[left])]
        if (left, right) not in self.shared:
            a, b = self.after[left], self.after[right]
            self.shared[left, right] = [
                (a[letter][1] + i, b[letter][1] + j) for letter in a.keys() & b.keys() for i, j in self.common(a[letter][0], b[letter][0])
            ]
        return self.shared[left, right]

    def near_pairs(self) -> list[list[tuple[int, int]]]:
        """For each state, the words it accepts that differ by one letter, by their places.
        The first word of a pair has the lower letter or lacks one.

        The edit is made where the words part, so each pair has one path."""
        found: list[list[tuple[int, int]]] = []
        for after in self.after:
            pairs = [(before + i, before + j) for target, before in after.values() for i, j in found[target]]
            for extra, (longer, there) in after.items():
                if extra == END:
                    continue
                for letter, (target, here) in after.items():
                    if letter == extra:
                        continue
                    if END < letter < extra:
                        pairs += [(here + i, there + j) for i, j in self.common(target, longer)]
                    if letter in self.after[longer]:
                        rest, skipped = self.after[longer][letter]
                        pairs += [(here + i, there + skipped + j) for i, j in self.common(target, rest)]
            found.append(pairs)
        return found


def sized(words: DataFrame) -> DataFrame:
    """Each word (word, n) once as the shorter and once as the longer word of a pair.

    ``size`` is the length of the shorter word; ``start`` and ``stop`` bound the place in it
    where the words may part, at first the whole word; ``part`` names what they share."""
    more = F.explode(F.array(F.lit(0), F.lit(1))).alias("more")
    size = F.length("word") - F.col("more")
    return words.select("word", "n", more).select("word", "n", "more", size.cast("string").alias("part"), F.lit(0).alias("start"), size.alias("stop"), F.lit(True).alias("last"))


def halved(parts: DataFrame) -> DataFrame:
    """Each row in two smaller parts: that of the words which share the first half of the
    place where they may part, and that of those which share its second half."""
    middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    shared = lambda mark, at, size: F.concat("part", F.lit(mark), F.substring("word", at + 1, size))
    new = F.array(
        F.struct(shared("<", F.col("start"), middle - F.col("start")).alias("part"), middle.alias("start"), F.col("stop"), F.col("last")),
        F.struct(shared(">", middle + F.col("more"), F.col("stop") - middle).alias("part"), F.col("start"), middle.alias("stop"), F.lit(False).alias("last")),
    )
    return parts.select("word", "n", "more", F.explode(new).alias("new")).select("word", "n", "more", "new.*")


def divided(words: DataFrame, limit: int) -> DataFrame:
    """The vocabulary in parts of at most ``limit`` words, unless these differ in a single place.

    Every two near words meet in exactly one part."""
    rows, done = stored(halved(sized(words)), "word-parts"), None
    while True:
        large = rows.where("stop - start > 1").groupBy("part").count().where(F.col("count") > limit).select("part")
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(large, "part", "left_anti").select(rows.columns)
        done = small if done is None else done.unionByName(small)
        rows = stored(halved(rows.join(large, "part", "left_semi").select(rows.columns)), "word-parts")


def near_words(parts: DataFrame) -> DataFrame:
    """For each word of ``divided``, from each part: ``n_near``, how many words are near it,
    and ``best``, the most frequent of them (``minus``, its number below zero, and ``form``)."""
    schema = "word string, n_near long, best struct<minus:long,form:string>"
    kinds = [pa.string(), pa.int64(), pa.struct([("minus", pa.int64()), ("form", pa.string())])]

    def compose(slice_: list[tuple[list[str], list[tuple]]]) -> pa.RecordBatch:
        acceptor = Acceptor()
        starts = [acceptor.add(middles) for middles, _ in slice_]
        # Common endings are followed letter by letter, and words may be very long.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 2 * max(len(middle) for middles, _ in slice_ for middle in middles)))
        found = acceptor.near_pairs()
        near: dict[str, tuple[int, tuple[int, str]]] = {}
        for start, (middles, rows) in zip(starts, slice_):
            for i, j in found[start]:
                (word, n, more, last), (other, m, extra, _) = rows[i], rows[j]
                # Two longer words meet again as shorter ones; words that part later, in the part that shares more.
                if more or not (last or not extra or not middles[j].startswith(middles[i])):
                    continue
                for a, b in ((word, (-m, other)), (other, (-n, word))):
                    count, best = near.get(a, (0, b))
                    near[a] = count + 1, min(best, b)
        counts, best = zip(*near.values()) if near else ((), ())
        best = [{"minus": minus, "form": form} for minus, form in best]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((list(near), counts, best), kinds)], names=["word", "n_near", "best"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        slice_, size = [], 0
        for _, part in groupby(rows, key=lambda row: row[0]):
            part = list(part)
            if len(part) > 1:
                slice_.append(([row[1] for row in part], [row[2:] for row in part]))
                size += len(part)
            if size >= SLICE_WORDS:
                yield compose(slice_)
                slice_, size = [], 0
        if slice_:
            yield compose(slice_)

    middle = F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start") + F.col("more")).alias("middle")
    dealt = parts.select("part", middle, "word", "n", "more", "last").repartition("part").sortWithinPartitions("part", "middle")
    return dealt.mapInArrow(run, schema)


def vocabulary(words: DataFrame, least: int = 2, shortest: int = 7) -> DataFrame:
    """``word`` and ``n`` for the words of at least ``shortest`` characters that occur ``least`` times."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for words with a form.

    Each round doubles the steps taken; forms grow tenfold in number, so few rounds do."""
    current = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        following = current.join(further, "root", "left")
        if following.where("next IS NOT NULL").isEmpty():
            return current
        current = stored(following.select("word", F.coalesce("next", "root").alias("root")), "roots")


def variants(words: DataFrame, least: int = 2, shortest: int = 7, factor: int = 10, part_words: int = PART_WORDS) -> DataFrame:
    """Each word of ``words`` (one row an occurrence) and the form it is a variant of.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (words one letter away), ``form`` (the most
    frequent of these if ``factor`` times as frequent as the word; of equals the first),
    ``form_n`` and ``root``, reached by following forms from the word. Null words count for
    nothing; other columns are left out."""
    known = stored(vocabulary(words, least, shortest), "vocabulary")
    near = near_words(divided(known, part_words)).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    frequent = -F.col("best.minus") >= factor * F.col("n")
    found = stored(
        known.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.minus")).alias("form_n")
        ),
        "variants",
    )
    last = roots(found.where("form IS NOT NULL"))
    return found.join(last, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
