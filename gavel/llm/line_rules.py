"""Clean documents line by line, and reject those that lose too much text.

Each line has to pass rules on its punctuation, on navigation and on boilerplate.
Lines that fail one are removed.  A document of which too few words are left was
mostly page furniture or junk, so it is rejected as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table
from gavel.llm.words import BATCH_BYTES, hash_words, small_batches

#: A document that loses more than this share of its words is rejected.
MOST_LOST = 0.5
#: Lines of fewer words may lack closing punctuation: headings, names, dates.
SENTENCE_WORDS = 4
#: Lines of at most this many words that hold two separators, or mostly menu words, are navigation.
NAVIGATION_WORDS = 12

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_END = re.compile(r"[.!?…:;。！？।؟۔][\"'”’»)\]*_]*(?:\s|$)|[。！？]")
_MARKS = re.compile(r"[^\w\s]")
_SEPARATORS = re.compile(r"[|»›·]|\s>\s")
_MENU = re.compile(r"\b(?:home|menu|log ?in|log ?out|sign (?:in|up)|register|search|next|previous|back|top|contact|about(?: us)?|"
                   r"help|faq|sitemap|share|tweet|print|accueil|connexion|suivant|startseite|anmelden|weiter|inicio|siguiente)\b", re.I)
_BOILERPLATE = re.compile(r"all rights reserved|copyright\s+(?:©|\(c\)|\d{4})|©\s*\d{4}|terms of (?:use|service)|privacy policy|"
                          r"(?:use|accept)s? (?:of )?cookies|enable javascript|subscribe to our|click here|read more$|lorem ipsum|"
                          r"(?:licensed|released) under the|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados", re.I)


def failed_rule(line: str, n_words: int) -> str | None:
    """The first rule that a line of ``n_words`` words breaks, or None.

    ``punctuation``: no sentence ends in it, or it has more marks than words.
    ``navigation``: menu words, or links with separators between them.
    ``boilerplate``: a legal, cookie or subscription notice.
    """
    separators, short = len(_SEPARATORS.findall(line)), n_words <= NAVIGATION_WORDS
    if 4 * separators >= n_words or short and (separators >= 2 or 2 * len(_MENU.findall(line)) >= n_words):
        return "navigation"
    if n_words >= SENTENCE_WORDS and (not _SENTENCE_END.search(line) or len(_MARKS.findall(line)) > n_words):
        return "punctuation"
    if n_words <= 10 * NAVIGATION_WORDS and _BOILERPLATE.search(line):
        return "boilerplate"
    return None


def clean_text(text: str) -> tuple[str, Counter]:
    """The lines that pass, and counts: ``left`` words in them, ``repeated_lines``
    with a word that equal an earlier one, and lines that broke each rule.
    A repeated line that is kept once is not boilerplate, so it stays."""
    kept, seen, counts = [], set(), Counter()
    for line in text.split("\n"):
        n_words = len(line.encode("utf-8", "replace").split())
        if n_words:
            counts["repeated_lines"] += line in seen
            seen.add(line)
            if broken := failed_rule(line, n_words):
                counts[broken] += 1
                continue
            counts["left"] += n_words
        kept.append(line)
    return "\n".join(kept), counts


def repeated_words(texts: pa.Array, length: int = 3) -> np.ndarray:
    """For each text, how many words lie in runs of ``length`` words that it holds twice or more."""
    words = hash_words(texts)
    text_of = np.repeat(np.arange(len(texts)), words.counts)
    at = np.flatnonzero(words.room() >= length)
    runs = words.runs(length, at)
    order = np.lexsort((runs, text_of[at]))
    same = (runs[order[1:]] == runs[order[:-1]]) & (text_of[at][order[1:]] == text_of[at][order[:-1]])
    twice = np.zeros(len(order), bool)
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    covered = np.zeros(len(words.hashes), bool)
    for i in range(length):
        covered[at[twice] + i] = True
    return np.bincount(text_of[covered], minlength=len(texts))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Clean every row of ``docs`` (doc_id, text); other columns are left out.

    Returns doc_id, ``text`` without the failed lines, ``kept`` (false if more than
    ``MOST_LOST`` of the words went), the words before and after (n_words, n_left),
    the lines that broke each rule (n_punctuation, n_navigation, n_boilerplate), and
    measures of the text as it came: word_chars, n_symbols, n_dup_lines and
    n_repeat_words.  Null texts count as empty; a text without words loses nothing
    and is kept.  Repeated rows give repeated results.
    """
    counted = ["n_words", "n_left", "n_punctuation", "n_navigation", "n_boilerplate", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            texts, rows = [], []
            repeats = repeated_words(batch.column("text"))
            for text, repeat in zip(batch.column("text"), repeats):
                text = text.as_py()
                cleaned, lines = clean_text(text)
                texts.append(cleaned)
                rows.append((len(text.encode("utf-8", "replace").split()), lines["left"], lines["punctuation"], lines["navigation"], lines["boilerplate"],
                             len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, _SYMBOLS)), lines["repeated_lines"], int(repeat)))
            numbers = np.array(rows, np.int64)
            kept = numbers[:, 1] >= (1 - MOST_LOST) * numbers[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(kept), *map(pa.array, numbers.T.copy())],
                                             ["doc_id", "text", "kept", *counted])

    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return whole.mapInArrow(run, f"doc_id {kind}, text string, kept boolean, " + ", ".join(f"{c} long" for c in counted))


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document: too short or repetitive texts
    fail at once, others if too few lines pass."""
    cleaned = clean_documents(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"),
                          "n_left", "n_punctuation", "n_navigation", "n_boilerplate")
