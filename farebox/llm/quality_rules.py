"""Quality rules: a table of thresholds on what a text is made of, compiled into one projection of Spark's own functions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.llm.expressions import let

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Frequent words of English, German, French and Spanish that running text can hardly do without.
STOP_WORDS = """
the of and to in is that for it with as was on be at by this from are or
der die das und ist den von zu mit sich des auf für nicht ein eine im dem es als
le la les et des en un une du que qui dans est pour pas par sur au ce il
el los las y que en del se por con una su para es al lo como más pero sus
""".split()

# Each rule: a measure's name, the measure over another one or as it is, and the least and the most that pass (None: no bound).
RULES = [
    ("mean_word_chars", "word_chars", "n_words", 2.0, 15.0),
    ("symbol_share", "n_symbols", "n_words", None, 0.1),
    ("stop_word_share", "n_stop_words", "n_words", 0.05, None),
    ("dup_line_share", "n_dup_lines", "n_lines", None, 0.5),
]


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs twice or more, the first time included."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    word = lambda i, n: F.get(words, i + n)

    def covered(runs: Column) -> Column:
        same = lambda a, b: (a["a"] == b["a"]) & (a["b"] == b["b"]) & (a["c"] == b["c"])
        again = F.filter(runs, lambda r, i: same(r, F.get(runs, i + 1)) | same(r, F.get(runs, i - 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2)))))

    runs = F.transform(starts, lambda w, i: F.struct(w.alias("a"), word(i, 1).alias("b"), word(i, 2).alias("c"), i.alias("at")))
    # Most texts repeat no run at all, which their hashes show without sorting; equal hashes alone prove nothing.
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, word(i, 1), word(i, 2)))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(F.sort_array(runs), covered)))


def measures(text: Column, stop_words: list[str] = STOP_WORDS) -> Column:
    """What a text is made of, as a struct of whole numbers; a null text counts as empty.

    ``n_words`` white-space separated words with ``word_chars`` characters, ``n_symbols`` of ``SYMBOLS``, ``n_stop_words`` words that are stop words as they stand, without
    punctuation, ``n_repeat_words`` (see ``repeated_words``), ``n_lines`` lines with a word and ``n_dup_lines`` of them equal to an earlier one.
    """
    text = F.coalesce(text, F.lit(""))

    def counted(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"), F.char_length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"), F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))).alias("n_stop_words"),
            repeated_words(words).alias("n_repeat_words"), F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return let(F.array_remove(F.split(text, SPACE), ""), lambda words: let(lines, lambda found: counted(words, found)))


def failed_rules(counts: dict[str, Column], rules: list[tuple] = RULES) -> Column:
    """The names of the rules that a text with these measures breaks. A share of nothing is 0."""
    def broken(name: str, part: str, whole: str, least: float | None, most: float | None) -> Column:
        share = F.when(counts[whole] > 0, counts[part] / counts[whole]).otherwise(0.0)
        bounds = ([share >= least] if least is not None else []) + ([share <= most] if most is not None else [])
        return F.when(~reduce(and_, bounds), F.lit(name))

    return F.array_compact(F.array(*(broken(*rule) for rule in rules)))
