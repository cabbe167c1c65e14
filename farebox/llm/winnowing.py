"""Document fingerprints by winnowing, with Spark's own functions only.

Every run of ``GRAM`` characters of a text is hashed, and of every ``WINDOW`` neighbouring hashes the smallest is kept,
the rightmost one of equals. Two texts that share ``GRAM + WINDOW - 1`` characters in a row therefore share a kept hash.
The hashes roll: each is made of those of its run's quarters, which it shares with the runs that start there, so that a
place costs two short steps and not one for each character of its run. The minima of windows are built in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.expressions import let

QUARTER = 4
GRAM = WINDOW = 4 * QUARTER
POSITION_BITS = 28
MAX_POSITION = (1 << POSITION_BITS) - 1


def winnow(text: Column) -> Column:
    """The kept hashes of ``text`` with their positions, packed in longs; null counts as empty.

    The upper bits hold the hash and the lower ones the position in characters, counted down, so that the smallest
    long of a window is its smallest hash at the rightmost place. ``hashes`` and ``positions`` unpack them. A text of fewer
    than ``GRAM`` characters has one hash of them all; one with fewer than ``WINDOW`` hashes keeps their smallest.
    """
    def but_last(xs: Column, n: int) -> Column:
        return F.slice(xs, F.lit(1), F.greatest(F.size(xs) - n, F.lit(1)))

    def with_later(xs: Column, step: int, use: Callable[..., Column]) -> Callable[[Column, Column], Column]:
        return lambda x, i: use(x, *(F.get(xs, i + n * step) for n in range(1, 4)))

    def packed(quarters: Column) -> Column:
        whole = with_later(quarters, QUARTER, F.xxhash64)
        return F.transform(but_last(quarters, GRAM - 1), lambda x, i: F.shiftleft(whole(x, i), POSITION_BITS)
                           .bitwiseOR(F.lit(MAX_POSITION).cast("long") - i))

    chars = F.split(F.coalesce(text, F.lit("")), "")
    quarters = let(chars, lambda xs: F.transform(xs, with_later(xs, 1, F.xxhash64)))
    smallest = let(let(quarters, packed), lambda xs: F.transform(xs, with_later(xs, 1, F.least)))
    return F.array_distinct(let(smallest, lambda xs: F.transform(but_last(xs, WINDOW - 1), with_later(xs, QUARTER, F.least))))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, POSITION_BITS)))


def positions(fingerprint: Column) -> Column:
    """The positions, in characters from 0, of a fingerprint's hashes."""
    return F.transform(fingerprint, lambda x: F.lit(MAX_POSITION) - x.bitwiseAND(F.lit(MAX_POSITION)))


def kept_by_first(fingerprint: Column, windows: Column) -> Column:
    """What the first ``windows`` windows of a text keep, from its whole ``fingerprint``.

    A hash is first kept where it enters a window as the smallest, or else where the one kept before it has left.
    """
    def place(x: Column) -> Column:
        return F.lit(MAX_POSITION) - x.bitwiseAND(F.lit(MAX_POSITION))

    def first_window(x: Column, i: Column) -> Column:
        before = F.get(fingerprint, i - 1)
        return F.when(i == 0, 0).when(x < before, place(x) - (WINDOW - 1)).otherwise(place(before) + 1)

    return let(windows, lambda n: F.filter(fingerprint, lambda x, i: first_window(x, i) < n))


def winnow_spliced(text: Column, size: Column, fingerprint: Column, other: Column, other_size: Column, other_fingerprint: Column) -> Column:
    """``winnow`` of the first ``size`` characters of ``text`` followed by the first ``other_size`` ones of ``other``.

    Both texts have been fingerprinted, so only the windows across the seam are hashed, unless a part is shorter than one window.
    The sizes may not exceed those of the texts.
    """
    reach = GRAM + WINDOW - 2  # characters of a window but one
    seam = winnow(F.concat(F.substring(text, size - reach + 1, F.lit(reach)), F.substring(other, F.lit(1), F.lit(reach))))
    moved = lambda kept, by: let(by, lambda n: F.transform(kept, lambda x: x - n))  # the position is counted down in the lowest bits
    joined = F.array_distinct(F.concat(kept_by_first(fingerprint, size - reach), moved(seam, size - reach),
                                       moved(kept_by_first(other_fingerprint, other_size - reach), size)))
    whole = winnow(F.concat(F.substring(text, F.lit(1), size), F.substring(other, F.lit(1), other_size)))
    return F.when((size > reach) & (other_size > reach), joined).otherwise(whole)


def digest(fingerprint: Column) -> Column:
    """A short text that stands for a whole fingerprint, positions included."""
    return F.md5(F.array_join(fingerprint.cast("array<string>"), " ").cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """Shared part, from 0 to 1, of two sets of hashes."""
    return let(F.size(F.array_intersect(a, b)), lambda shared: shared / (F.size(a) + F.size(b) - shared))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint every row, and set beside it the text and fingerprint of the row with the next higher ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``. The last row is followed by the first one. Null ids come first, and rows that share an id are ordered by their text's
    hash. Rows are dealt by id range into about ``parts`` groups, each with a copy of the next group's first row.
    """
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts)))
    found = docs.agg(F.percentile_approx("doc_id", shares, F.lit(100 * parts)).alias("bounds"), F.min("doc_id").alias("first"),
                     F.count_if(F.isnull("doc_id")).alias("nulls")).first()
    first = None if found["nulls"] else found["first"]
    bounds = sorted({b for b in found["bounds"] or () if b != first})
    # Two short searches instead of one through all bounds.
    step = max(1, int(len(bounds) ** 0.5))
    chunks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    group = F.lit(0)
    if bounds:
        heads = F.array(*(F.lit(c[0]) for c in chunks))
        inner = F.array(*(F.array(*map(F.lit, c)) for c in chunks))
        below = lambda xs: F.size(F.filter(xs, lambda x: x <= F.coalesce("doc_id", F.lit(bounds[0] - 1))))
        group = let(below(heads), lambda n: F.when(n == 0, 0).otherwise((n - 1) * step + below(F.element_at(inner, F.greatest(n, F.lit(1))))))
    is_bound = F.col("doc_id").isin(bounds) if len(bounds) < 10 else F.array_contains(F.array(*map(F.lit, bounds)), F.col("doc_id"))
    is_first = F.col("doc_id").eqNullSafe(F.lit(first))
    place = lambda g, extra: F.struct(g.cast("int").alias("group"), F.lit(extra).alias("extra"))
    dealt = (docs.withColumn("_group", group)
             .withColumn("_places", F.when(is_first, F.array(place(F.col("_group"), 0), place(F.lit(len(bounds)), 2)))
                         .when(is_bound, F.array(place(F.col("_group"), 0), place(F.col("_group") - 1, 1)))
                         .otherwise(F.array(place(F.col("_group"), 0))))
             .select("doc_id", "text", F.explode("_places").alias("_place")).select("doc_id", "text", "_place.*"))
    order = Window.partitionBy("group").orderBy("extra", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    # Texts move once; each is fingerprinted where it arrives, and the next row reuses the result.
    prints = dealt.repartition("group").withColumn("fingerprint", winnow(F.col("text")))
    return (prints.withColumns({"next_text": F.lead("text").over(order), "next_fingerprint": F.lead("fingerprint").over(order)})
            .where("extra = 0").drop("group", "extra"))
