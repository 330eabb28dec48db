"""Spelling variants of the words of a corpus, found by permuterm rotations.

Every word gets an end marker and is written in all its rotations, each starting behind one character.  Words that differ
in one replaced character then share a rotation up to that character, which comes last; a word that lacks the
character is that beginning itself.  Sorted by the beginning, near words lie together, and a group holds no
more words than there are characters, so each one is scanned on its own and gives one row for each of its words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.tables import saved

LETTERS = "A-Za-zÀ-ÿ"
END = "\x00"
#: A form is at least so many times as frequent as its variant.
DOMINANCE = 10


def read_words(docs: DataFrame, min_length: int) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters of at least ``min_length`` characters; only A-Z are lower-cased."""
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """``key``, ``word``, ``n`` and ``gap`` for every rotation of every word.

    With ``gap`` the key skips one character of the word: 2 for the first of equal neighbours, else 1; without (0) the
    key is the whole rotation.  So words that differ by an insertion meet once as 2 and 0, others once as 1 or 2.
    """
    size = F.char_length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    head, tail = F.expr("left(word, at)"), F.expr("substring(word, at + 1)")
    skipped, before = F.expr("substring(word, at + 1, 1)"), F.expr("if(at = 0, '', substring(word, at, 1))")
    both = F.array(
        F.struct(F.concat(tail, F.lit(END), head).alias("key"), F.lit(0).alias("gap")),
        F.struct(F.concat(F.expr("substring(word, at + 2)"), F.lit(END), head).alias("key"), F.when(skipped == before, 1).otherwise(2).alias("gap")),
    )
    return turned.select("word", "n", F.inline(F.when(F.col("at") < size, both).otherwise(F.slice(both, 1, 1)))).select("key", "word", "n", "gap")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (its near word of largest ``n``, then smallest) for words that have near words."""
    groups = rotations(words).groupBy("key").agg(F.collect_list(F.struct("word", "n", "gap")).alias("members")).where("size(members) > 1")
    others = F.expr("filter(members, x -> x.word <> m.word and x.gap + m.gap >= 2 and (x.gap * m.gap > 0 or x.gap + m.gap = 2))")
    scanned = groups.select("members", F.explode("members").alias("m")).select("m.word", others.alias("others")).where("size(others) > 0")
    first = F.array_min(F.transform("others", lambda x: F.struct((-x["n"]).alias("less"), x["word"].alias("word"))))
    best = scanned.select("word", F.size("others").alias("found"), first.alias("first"))
    return best.groupBy("word").agg(F.sum("found").alias("n_near"), F.min("first").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int, min_count: int = 2, dominance: int = DOMINANCE) -> DataFrame:
    """Group the spellings of the words in ``words``, which has a row for each occurrence in column ``word``.

    Words of at least ``min_length`` characters and ``min_count`` occurrences are returned with ``n``, their count;
    ``n_near``, the number of words that differ by one inserted, deleted or replaced character; ``form``, the most frequent
    of these if it is at least ``dominance`` times as frequent as the word, with its count ``form_n``; and ``root``, where
    following the forms ends.  Null words are left out; an empty table gives no rows; other columns are not read.
    """
    long_enough = words.select("word").where(F.char_length("word") >= min_length)
    counted = saved(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    grouped = counted.join(near_words(counted), "word", "left")
    form_n = -F.col("best.less")
    dominant = form_n >= dominance * F.col("n")
    found = saved(
        grouped.select(
            "word", F.when(dominant, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, form_n).alias("form_n")
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
