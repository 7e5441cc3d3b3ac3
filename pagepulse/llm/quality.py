"""Quality rules for texts, lines first.

Each line is judged by its punctuation, by signs of navigation and by
boilerplate phrases.  Lines that fail are removed, and a document goes if too
much of its text went with them, or if it is too short or repeats itself.  Lines
and words of many documents are judged together as Arrow and numpy columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: The end of a sentence, a heading or a quotation.
SENTENCE_END = r"[.!?:;\x{2026}\x{3002}\x{FF01}\x{FF1F}]['\")\]\x{2019}\x{201D}\x{00BB}]*[\x20\x09-\x0D]*$"
#: A line without such an end fails if it is shorter than a paragraph.
PARAGRAPH_WORDS = 20
SYMBOLS_A_WORD = 0.3
#: Signs between the items of a menu or a trail of links; that many for every ten words are navigation.
SEPARATORS = r"\x20(?:[|/>\x{00BB}\x{203A}\x{00B7}\x{2022}])(?:\x20|$)"
FEWEST_SEPARATORS = 2
SEPARATORS_A_WORD = 0.1
NAVIGATION = (
    r"(?i)^[^\pL]*(?:home|menu|next|previous|back to top|skip to (?:main )?content|log ?in|sign (?:in|up)|register|search|"
    r"share(?: this)?|tweet|print|read more|load more|show more|site ?map|contact(?: us)?|about(?: us)?)[^\pL]*$"
)
BOILERPLATE = (
    r"(?i)all rights reserved|copyright (?:\(c\)|\x{00A9}|[0-9]{4})|terms (?:of (?:use|service)|and conditions)|privacy policy|"
    r"cookie (?:policy|settings)|(?:use|uses|accept) cookies|enable javascript|lorem ipsum|subscribe to our newsletter|powered by [a-z]+$"
)
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED = 0.3
MOST_LOST = 0.5
BYTES_AT_ONCE = 1 << 23

MEASURES = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_failed_lines", "lost_chars")]
)
MEASURES_DDL = ", ".join(f"{field.name} long" for field in MEASURES)


def _codes(values: np.ndarray) -> np.ndarray:
    return pd.factorize(values)[0]


def _repeated_words(words: np.ndarray, document: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Whether each word lies in a window of ``window`` words (a power of two) that its document has more than once.

    Windows double in length, each named by the pair of halves, so equal names mean equal words.
    """
    names, width = words, 1
    while width < window and len(names) > width:
        names = _codes(names[:-width] * (len(words) + 1) + names[width:])
        width *= 2
    covered = np.zeros(len(words) + 1, np.int64)
    if width == window:
        inside = np.flatnonzero(document[: len(names)] == document[window - 1 :])
        own = _codes(names[inside] * (document[-1] + 1) + document[inside])
        again = inside[np.bincount(own)[own] > 1] if len(own) else inside
        covered[again] += 1
        np.subtract.at(covered, again + window, 1)
    return np.cumsum(covered[:-1]) > 0


def _measured(texts: pa.Array, keep_text: bool) -> pa.StructArray:
    """Measures of whole texts, with the text of the lines that passed if asked for."""
    n = len(texts)
    split = pc.split_pattern(texts, "\n")
    lines, of_line = split.flatten(), np.asarray(pc.list_parent_indices(split))
    parts = pc.split_pattern_regex(lines, SPACES)
    words, line = parts.flatten(), np.asarray(pc.list_parent_indices(parts))
    chars = np.asarray(pc.utf8_length(words)).astype(np.int64)
    real = chars > 0
    words, line, chars = words.filter(pa.array(real)), line[real], chars[real]
    document = of_line[line]
    line_words = np.bincount(line, minlength=len(lines))
    line_chars = np.bincount(line, chars, len(lines)).astype(np.int64)

    full = np.flatnonzero(line_words)
    texts_of_lines = np.asarray(lines.dictionary_encode().indices).astype(np.int64)[full]
    repeats = pd.Series(texts_of_lines * n + of_line[full]).duplicated().to_numpy()
    repeated = _repeated_words(np.asarray(words.dictionary_encode().indices).astype(np.int64), document) if len(words) else np.zeros(0, bool)

    has = lambda pattern: np.asarray(pc.match_substring_regex(lines, pattern))
    count = lambda pattern: np.asarray(pc.count_substring_regex(lines, pattern))
    symbols, separators = count(SYMBOLS), count(SEPARATORS)
    failed = ~has(SENTENCE_END) & (line_words < PARAGRAPH_WORDS)
    failed |= symbols > SYMBOLS_A_WORD * line_words
    failed |= (separators >= FEWEST_SEPARATORS) & (separators > SEPARATORS_A_WORD * line_words)
    failed |= has(NAVIGATION) | has(BOILERPLATE)
    failed &= line_words > 0

    total = lambda index, weights=None: pa.array(np.bincount(index, weights, n).astype(np.int64))
    columns = [
        total(document), total(document, chars), total(of_line, symbols), total(of_line[full][repeats]), total(document[repeated]),
        total(of_line[full]), total(of_line[failed]), total(of_line[failed], line_chars[failed]),
    ]
    if not keep_text:
        return pa.StructArray.from_arrays(columns, fields=list(MEASURES))
    kept = lines.filter(pa.array(~failed))
    offsets = np.r_[0, np.cumsum(np.bincount(of_line[~failed], minlength=n))].astype(np.int32)
    left = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), kept), pa.scalar("\n", pa.large_string())).cast(pa.string())
    return pa.StructArray.from_arrays([*columns, left], fields=[*MEASURES, pa.field("text", pa.string())])


def _in_slices(texts: pa.Array, keep_text: bool) -> pa.Array:
    """Work through a batch in slices of some megabytes; a longer text is a slice of its own."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    place = np.cumsum(np.asarray(pc.binary_length(texts))) // BYTES_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(texts)]
    return pa.concat_arrays([_measured(texts.slice(a, b - a), keep_text) for a, b in zip(edges, edges[1:], strict=False)])


def measured_text(text: Column, keep_text: bool = False) -> Column:
    """A struct of the measures of a text, and with ``keep_text`` the text without its failed lines."""
    kind = f"struct<{MEASURES_DDL.replace(' long', ':long')}{', text:string' if keep_text else ''}>"

    @F.arrow_udf(kind)
    def measured(texts: pa.Array) -> pa.Array:
        return _in_slices(texts, keep_text)

    return measured(text)


def fails_base_rules(measures: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (measures["n_words"] < FEWEST_WORDS) | (measures["n_repeat_words"] * 10 > measures["n_words"] * round(10 * MOST_REPEATED))


def passes(measures: Column) -> Column:
    """Whether a document stays: it passes the base rules and lost at most half of its text."""
    return ~fails_base_rules(measures) & (measures["lost_chars"] <= MOST_LOST * measures["word_chars"])


def clean_documents(documents: DataFrame) -> DataFrame:
    """``documents`` that pass, each with the text of the lines that passed; all other columns stay.

    Null and empty texts have no words and go; blank lines stay.  Rows are
    judged one by one, so repeated rows are all kept or all dropped.
    """
    found = documents.withColumn("__found", measured_text(F.col("text"), keep_text=True)).filter(passes(F.col("__found")))
    return found.withColumn("text", F.col("__found.text")).drop("__found")


def quality_report(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document."""
    found = documents.select("doc_id", measured_text(F.col("text")).alias("found"))
    names = [field.name for field in MEASURES]
    return found.select(
        "doc_id",
        *(f"found.{name}" for name in names[:5]),
        fails_base_rules(F.col("found")).alias("base_failed"),
        passes(F.col("found")).alias("kept"),
        *(f"found.{name}" for name in names[5:]),
    )
