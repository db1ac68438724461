"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut twice into prefix, middle and suffix, and the middle moves to the
end. Cuts fall between words or between characters, while the texts are UTF-8
bytes. An index of the characters that take more than one byte converts between
the two; all other characters, mostly ASCII, are plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm import text_arrays as A

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class CharacterIndex:
    """Converts byte positions of a UTF-8 text to code-point positions and back.

    Only characters of several bytes are recorded: where they are, and how many
    bytes beyond one all of them up to there take.
    """

    def __init__(self, data: np.ndarray):
        self._bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self._bytes]
        self._excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self._chars = self._bytes - self._excess[:-1]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        return places - self._excess[np.searchsorted(self._bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        return places + self._excess[np.searchsorted(self._chars, places)]


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte position of each unit: a run of ASCII letters or any other character."""
    letter = _LETTER[data]
    inner = (data & 0xC0) == 0x80
    inner[1:] |= letter[1:] & letter[:-1]
    inner[bounds[:-1][bounds[:-1] < len(data)]] = False
    return np.flatnonzero(~inner)


def cut_places(text: A.TextSlice, draws: np.ndarray, by_character: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each document, and its two cuts (rows: documents) as byte and
    as code-point positions in the slice. ``draws`` has two numbers for each document."""
    index = CharacterIndex(text.data)
    if by_character:
        ends = index.to_chars(text.bounds)
        count = np.diff(ends)
        chars = ends[:-1, None] + np.sort(draws % (count + 1)[:, None], axis=1)
        return count, index.to_bytes(chars), chars
    starts = unit_starts(text.data, text.bounds)
    first = np.searchsorted(starts, text.bounds)
    count = np.diff(first)
    units = first[:-1, None] + np.sort(draws % (count + 1)[:, None], axis=1)
    # the unit after a document's last one starts where the next document does
    places = np.append(starts, len(text.data))[units]
    return count, places, index.to_chars(places)


def fill_in_middle(documents: DataFrame, salt: str = "1", plain_percent: int = 10, spm_percent: int = 20,
                   by_character: bool = False) -> DataFrame:
    """``doc_id``, ``text`` rearranged, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    The form ``psm`` is prefix, suffix, middle, each behind its mark; ``spm``
    puts the suffix first and is used for ``spm_percent`` of the rearranged
    texts. ``plain`` texts stay as they are, without cuts: ``plain_percent`` of
    all, empty and null texts (which become empty), and texts that hold a mark
    themselves. Cuts fall between units (runs of ASCII letters, or single other
    characters) or, ``by_character``, anywhere between characters. All choices
    hang on ``salt`` and ``doc_id`` alone, so repeated rows and reruns agree; a
    null ``doc_id`` counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda n: F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    form = (F.when((text == "") | text.rlike(MARK) | (draw(2) % 100 >= 100 - plain_percent), "plain")
            .when(draw(3) % 100 < spm_percent, "spm").otherwise("psm"))

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
        for batch in batches:
            draws = np.stack([batch.column(name).to_numpy() for name in ("first", "second")], axis=1)
            for part in A.text_slices(batch.column("text")):
                rows = batch.slice(part.first, part.last - part.first)
                count, places, chars = cut_places(part, draws[part.first:part.last], by_character)
                raw, out = part.data.tobytes(), []
                for kind, begin, end, (a, b) in zip(rows.column("form").to_pylist(), part.bounds.tolist(),
                                                    part.bounds[1:].tolist(), places.tolist()):
                    if kind == "plain":
                        out.append(raw[begin:end])
                    elif kind == "psm":
                        out.append(b"".join((p, raw[begin:a], s, raw[b:end], m, raw[a:b])))
                    else:
                        out.append(b"".join((s, raw[b:end], p, raw[begin:a], m, raw[a:b])))
                begins = CharacterIndex(part.data).to_chars(part.bounds[:-1])
                plain = np.array([kind == "plain" for kind in rows.column("form").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(out, pa.binary()).cast(pa.string()), rows.column("form"), pa.array(count),
                     pa.array(chars[:, 0] - begins, mask=plain), pa.array(chars[:, 1] - chars[:, 0], mask=plain)],
                    names=["doc_id", "text", "form", "n_units", "prefix_chars", "middle_chars"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text.alias("text"), form.alias("form"), draw(0).alias("first"), draw(1).alias("second")).mapInArrow(
        rearranged, f"doc_id {kind}, text string, form string, n_units long, prefix_chars long, middle_chars long")


def restored(text: str | Column, form: str | Column) -> Column:
    """The text as it was before ``fill_in_middle``, from its result alone."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    part = lambda n: F.get(F.split(text, MARK, -1), F.lit(n))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(text))
