"""Cleans texts line by line, and rejects those that lose too much.

Rules look at one line at a time: its punctuation, whether it is a menu, whether
it is boilerplate such as a cookie notice, and whether it says words over and over. Lines that fail are removed.
A text of which little is left was not prose and is rejected as a whole, as is
one that is very short or repeats itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.words import SPACED, split_words, utf8_texts

#: Bytes that make no character of a word: white space, and all but the first byte of a character.
_NO_CHARACTER = bytes([*b" \t\n\r\v\f", *range(0x80, 0xC0)])
_SYMBOLS = b"#*$%&|<>"
#: Marks that end few words of prose, and a word that ends in one; a single ! or ? is no such end.
_MARKS = b"#*$%&|<>=~^_/\\{}[]+@!?"
_MARKED = re.compile(rb"(?:[" + re.escape(_MARKS[:-2]) + rb"]|[!?]{2,})[\"')]*(?=\s|\Z)")
#: What stands between the entries of a menu.
_DIVIDERS = {x.encode() for x in ("|", "/", ">", ">>", "»", "›", "·", "•", "-")}
_SENTENCE_END = re.compile(rb"(?:[.!?:;]|\xe2\x80\xa6|\xe3\x80\x82)(?:[\"')\]]|\xc2\xbb|\xe2\x80[\x99\x9c\x9d])*\s*\Z")
#: Phrases of notices that sites put on their pages, in lower case.
_BOILERPLATE = [
    x.encode()
    for x in (
        "all rights reserved", "licensed under", "licenced under", "terms of use", "terms of service", "terms and conditions",
        "privacy policy", "cookie policy", "cookie settings", "uses cookies", "use cookies", "accept cookies", "accept all cookies",
        "enable javascript", "requires javascript", "lorem ipsum", "subscribe to our", "sign up for our", "click here", "read more",
        "share this", "follow us", "skip to content", "skip to main content", "alle rechte vorbehalten", "verwendet cookies",
        "verwenden cookies", "datenschutzerklärung", "tous droits réservés", "politique de confidentialité", "utilise des cookies",
        "todos los derechos reservados", "política de privacidad", "utiliza cookies",
    )
]
_BOILERPLATE_WORDS = 40
_MENU_ENTRIES = 4
_MARKED_SHARE = 0.3
_UNENDED_WORDS = 8
_STUTTER_WORDS = 8
#: A text is rejected if lines with more than this share of its words are removed.
MAX_LOST = 0.5


def failed_rule(line: bytes, phrases: list[bytes] = _BOILERPLATE) -> str | None:
    """The rule that a line fails: ``punctuation``, ``navigation``, ``boilerplate`` or ``stutter``; None if it is fine or blank."""
    words = line.split()
    n = len(words)
    if n == 0:
        return None
    dividers = sum(map(_DIVIDERS.__contains__, words))
    if dividers >= _MENU_ENTRIES - 1 and 6 * dividers >= n:
        return "navigation"
    most = max(1, _MARKED_SHARE * n)
    if len(line) - len(line.translate(None, _MARKS)) > most and len(_MARKED.findall(line)) > most:
        return "punctuation"
    if n < _UNENDED_WORDS and not _SENTENCE_END.search(line):
        return "navigation"
    if phrases and n <= _BOILERPLATE_WORDS and any(map(line.lower().__contains__, phrases)):
        return "boilerplate"
    if n >= _STUTTER_WORDS and 2 * sum(map(eq, words, words[1:])) > n:
        return "stutter"
    return None


def repeated_words(text: bytes, window: int = 8) -> tuple[int, int]:
    """The number of words, and how many of them lie in runs of ``window`` words that the text has twice or more.

    Runs are numbered by doubling: equal pairs of equal runs are equal runs of
    twice the length. So words are compared as they are, not by a hash.
    """
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    parts = [np.fromiter(map(number.__getitem__, piece), np.int64, len(piece)) for piece in split_words(text, SPACED)]
    runs = np.concatenate(parts) if parts else np.empty(0, np.int64)
    n, width = len(runs), 1
    # A run that occurs twice consists of words that do.
    once = np.flatnonzero(np.bincount(runs)[runs] == 1) if n else runs
    if np.diff(once, prepend=-1, append=n).max() <= window:
        return n, 0
    while width < window:
        step = min(width, window - width)
        runs = np.unique(runs[:-step] * (int(runs.max()) + 1) + runs[step:], return_inverse=True)[1]
        width += step
    again = (np.bincount(runs)[runs] > 1).astype(np.int64)
    inside = np.zeros(n + 1, np.int64)
    inside[: len(again)] += again
    inside[window : window + len(again)] -= again
    return n, int(np.count_nonzero(np.cumsum(inside)))


def clean_text(text: bytes) -> tuple[bytes, int]:
    """The lines of a text that pass all rules, and the number of words in the others."""
    kept, lost = [], 0
    phrases = list(filter(text.lower().__contains__, _BOILERPLATE))
    for line in text.split(b"\n"):
        if failed_rule(line, phrases):
            lost += len(line.split())
        else:
            kept.append(line)
    return b"\n".join(kept), lost


def judge_text(text: bytes) -> tuple[int, int, int, int, int, int, str]:
    """Words, characters in words, symbols, repeated lines, repeated words, words in removed lines, and what is left."""
    n, again = repeated_words(text)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    kept, lost = clean_text(text)
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return n, len(text.translate(None, _NO_CHARACTER)), symbols, len(lines) - len(set(lines)), again, lost, kept.decode()


def clean_lines(docs: DataFrame, min_words: int = 20, max_repeated: int = 30, max_lost: float = MAX_LOST) -> DataFrame:
    """Remove lines that are no prose, and tell which texts to keep.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    for every row: ``doc_id``, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in runs of 8 that occur twice or more) and
    ``n_lost_words`` (in removed lines), ``cleaned`` (the text without those
    lines), ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them repeated) and ``kept``: false also if
    more than ``max_lost`` of the words are lost. A null is an empty text.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")

    def judge(texts: pa.Array) -> pa.Array:
        found = [judge_text(text) for text in utf8_texts(texts)]
        columns = zip(*found, strict=True) if found else [()] * 7
        types = [pa.int64()] * 6 + [pa.string()]
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], [*counts, "cleaned"])

    kind = ", ".join(f"{x} long" for x in counts) + ", cleaned string"
    judged = docs.select("doc_id", F.arrow_udf(judge, kind)("text").alias("r")).select("doc_id", "r.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("n_lost_words") <= max_lost * F.col("n_words")))


def text_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of all documents are prose, and the counts behind it."""
    found = clean_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
