"""Rearrange texts for fill-in-the-middle training, with built-in functions only.

A text is a row of lines. Two cut points, drawn from a hash of the document's
id, part it into prefix, middle and suffix, and the middle moves to the end, so
that a model learns to write it from both sides:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
* ``plain``: the text as it was.

``regexp_count`` gives the number of lines. Each row then has its own pattern,
in which counted groups of lines stand for prefix and middle. One match of it
captures all three parts, and its replacement puts them in their new order. The
groups are possessive, so the regex engine runs through them in a loop: a text
may have any number of lines without deep recursion.

A null text counts as empty. Empty texts and those that already hold a marker
stay plain. A null ``doc_id`` is hashed like an empty text. Repeated rows are
treated alike. Columns named like an added one are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A line with its end, or what follows the last line end.
LINE = r"[^\n]*\n|[^\n]+"
ADDED = ("n_lines", "form", "prefix_chars", "middle_chars")
_ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
_ARRANGED = {"psm": rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "spm": rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z"}
_RESTORED = {"psm": "$1$3$2", "spm": "$2$3$1"}


def _draw(seed: int, number: int) -> Column:
    """The document's ``number``-th 32-bit draw: eight digits of a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def _by_form(texts: dict[str, str]) -> Column:
    return F.when(F.col("form") == "psm", texts["psm"]).otherwise(texts["spm"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """The documents with ``text`` rearranged, and ``n_lines, form, prefix_chars, middle_chars`` added.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of
    those as ``spm``. Lengths are in characters and null for plain texts.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    form = (F.when((text == "") | marked | (_draw(seed, 3) % 100 >= percent), "plain")
            .when(_draw(seed, 4) % 100 < suffix_first, "spm").otherwise("psm"))
    lines = F.regexp_count(text, F.lit(LINE)).cast("long")
    rows = docs.drop(*ADDED).withColumns({"text": text, "n_lines": lines, "form": form})
    cuts = [_draw(seed, i) % (F.col("n_lines") + 1) for i in (1, 2)]
    first, last = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(rf"(?s)\A((?:{LINE}){{%d}}+)((?:{LINE}){{%d}}+)(.*)\z", first, last - first)
    arranged = F.regexp_replace("text", pattern, _by_form(_ORDERS))
    rows = rows.withColumn("text", F.when(F.col("form") == "plain", F.col("text")).otherwise(arranged))

    def place(marker: str) -> Column:
        return F.locate(marker, F.col("text")).cast("long")

    size = len(PREFIX)
    prefix = F.when(F.col("form") == "psm", place(SUFFIX) - size - 1).when(F.col("form") == "spm", place(MIDDLE) - place(PREFIX) - size)
    middle = F.when(F.col("form") != "plain", F.char_length("text") - place(MIDDLE) - size + 1)
    return rows.withColumns({"prefix_chars": prefix, "middle_chars": middle})


def restore(docs: DataFrame) -> DataFrame:
    """The documents of :func:`fill_in_middle` with their texts as they were, from ``text`` and ``form`` alone."""
    restored = F.regexp_replace("text", _by_form(_ARRANGED), _by_form(_RESTORED))
    return docs.withColumn("text", F.when(F.col("form") == "plain", F.col("text")).otherwise(restored))
