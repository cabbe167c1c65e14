"""Spelling variants: words that differ by one inserted, deleted or replaced character, found among sorted rotations.

Every word is marked with a terminator and rotated to each of its places. A rotation that starts behind an edited
character ends with it, so words that differ only there share everything but their rotations' last characters: they are
neighbours in the sorted rotations, in one range with a common prefix. A word that lacks the character is that prefix
itself. Spark sorts the rotations by these prefixes and scans range by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.shared import stored

TERMINATOR = "\0"
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A prefix longer than this is sorted by its digest, which no plain prefix equals, as digests lack the terminator.
PLAIN_PREFIX = 64


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, run``: every longest run of Latin letters in every text, repeats kept, with A-Z in lower case.

    A null text has none. Accented capitals stay as they are.
    """
    runs = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.char_length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, SMALL)).alias("run"))


def vocabulary(words: DataFrame, word_col: str = "word", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: the distinct words of at least ``min_chars`` characters and ``min_count`` rows. Nulls are no words."""
    word = F.col(word_col)
    return (words.select(word.alias("word")).where(F.char_length("word") >= min_chars)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _rotations(words: DataFrame) -> DataFrame:
    """``prefix, word, n, skips, first``: two rows for each place of a word.

    One has the whole rotation that starts there. The other ``skips`` the character there, and ``first`` tells whether it
    differs from the one before it: deleting either of two equal neighbours gives the same word, which counts once.
    """
    word, at = F.col("word"), F.col("at")
    before = F.substring(word, F.lit(1), at - 1)
    rotation = lambda start: F.concat(F.substring(word, start, F.char_length(word)), F.lit(TERMINATOR), before)
    places = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.char_length("word") + 1)).alias("at"))
    first = (at == 1) | (F.substring(word, at, F.lit(1)) != F.substring(word, at - 1, F.lit(1)))
    entry = lambda prefix, skips, first: F.struct(prefix.alias("prefix"), F.lit(skips).alias("skips"), first.alias("first"))
    entries = F.array(entry(rotation(at), False, F.lit(False)), entry(rotation(at + 1), True, first))
    rows = places.select("word", "n", "at", F.explode(entries).alias("e")).where("not e.skips or at <= char_length(word)")
    prefix = F.when(F.octet_length("e.prefix") > PLAIN_PREFIX, F.sha2("e.prefix", 256)).otherwise(F.col("e.prefix"))
    return rows.select(prefix.alias("prefix"), "word", "n", "e.skips", "e.first")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, nearest`` of the words that have near ones: how many, and ``nearest.n, nearest.word`` of the most frequent.

    ``words`` has distinct ``word`` and ``n``. ``nearest.n`` is negative, so that the smallest struct has the largest count and, of
    equal counts, the smallest word. Two words are near in one range only. A range has at most one word
    for each character of the alphabet, so none grows with the input.
    """
    ranges = Window.partitionBy("prefix").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct((-F.col("n")).alias("n"), "word")
    nth = lambda which, i: F.nth_value(F.when(which, own), i, ignoreNulls=True).over(ranges)
    skips, first = F.col("skips"), F.col("first")
    scanned = _rotations(words).select(
        "word", "skips", "first", nth(skips, 1).alias("top"), nth(skips, 2).alias("second"), nth(first, 1).alias("longer"),
        nth(~skips, 1).alias("shorter"), F.count_if(skips).over(ranges).alias("replaced"), F.count_if(first).over(ranges).alias("longer_ones"))
    shorter = F.when(first, F.col("shorter"))
    other = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    found = scanned.select(
        "word", F.when(skips, F.col("replaced") - 1 + shorter.isNotNull().cast("int")).otherwise(F.col("longer_ones")).alias("n_near"),
        F.when(skips, F.least(other, shorter)).otherwise(F.col("longer")).alias("nearest")).where("n_near > 0")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links ``word, form`` end. Each round doubles how far every word looks."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        joined = roots.join(further, F.col("root") == F.col("_word"), "left")
        step = stored(joined.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "word-roots")
        if not step.where("moved").head(1):
            return step.drop("moved")
        roots = step.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: each word with the likelier spelling that it may be a variant of.

    ``words`` has ``word`` and ``n``, its number of uses; rows that repeat a word are added up and nulls left out. ``form`` is the near word with
    the most uses, the smallest by code point of equals, if it has at least ``ratio`` (2 or more) times as many as the word, else null. ``root``
    is where the forms end that begin at the word, or the word itself. Time and shuffled rows grow with a word's length, and with its
    square for words of hundreds of letters. An empty table gives none.
    """
    if ratio < 2:
        raise ValueError("with a ratio below 2, forms could lead back to their word")
    words = stored(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = near_words(words).select(F.col("word").alias("_word"), "n_near", F.col("nearest.word").alias("form"), (-F.col("nearest.n")).alias("form_n"))
    common = F.col("form_n") >= ratio * F.col("n")
    only = lambda c: F.when(common, F.col(c)).alias(c)
    found = stored(words.join(near, F.col("word") == F.col("_word"), "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), only("form"), only("form_n")), "near-words")
    roots = _last_forms(found.where("form is not null")).select(F.col("word").alias("_word"), "root")
    return (found.join(roots, F.col("word") == F.col("_word"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
